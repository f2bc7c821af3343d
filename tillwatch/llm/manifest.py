"""Commit to a dataset with a single Merkle root and generate inclusion proofs for its rows.

Each row is a leaf, and each group of rows has its own tree. At each level, chunks of ``fanout``
consecutive nodes, including a final partial chunk, are hashed with SHA-256 until one node remains:
the group's *subroot*. Subroots are combined into the root in the same way. Digests are hex strings.

Internal nodes are content-addressed: each record maps a digest to its children, with no position.
Proof generation starts at the root, selects a child with each digit of the leaf's rank, and
collects the siblings. The records for several levels below a node are stored together as a *pack*
keyed by that node's digest, and requests are batched by pack. A traversal therefore takes one join
per *tier* of packs, and even the root joins to only one row.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    octet_length,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tillwatch.bounded import prepare_lookup
from tillwatch.llm.columns import let
from tillwatch.llm.tables import stored
from tillwatch.operators.ordering import number_rows
from tillwatch.session import scratch_folder

_RECORDS_TYPE = "array<struct<digest: string, children: array<string>>>"
_PROOF_SEGMENT_TYPE = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class TreeShape:
    """The number of children per node and levels per pack. Only ``fanout`` affects the digests."""

    fanout: int = 2
    pack_levels: int = 8

    def __post_init__(self):
        if self.fanout < 2 or self.pack_levels < 1 or self.span > 4096:
            raise ValueError(f"a pack must span 2 to 4096 nodes: {self}")

    @property
    def span(self) -> int:
        """The number of nodes directly below a full pack."""
        return self.fanout**self.pack_levels

    def height(self, leaf_count: Column) -> Column:
        """Return the number of levels above ``leaf_count`` leaves."""
        powers = [
            self.fanout**level for level in range(63) if self.fanout**level < 2**63
        ]
        return size(F.filter(lit(powers), lambda power: power < leaf_count))

    def tiers(self, height: int) -> range:
        """Return the tier indices for a tree of the given height, from the leaves up."""
        return range(max(-(-height // self.pack_levels), 1))


def row_digest(*fields: Column | str) -> Column:
    """Return a row's leaf hash, encoding fields as ``<UTF-8 length>:<text>``, or ``-`` if null."""
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and proof. Only an unmodified row gives the manifest root."""

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(concat(step["before"], node, step["after"]), 256)

    return aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column | str) -> Column:
    """Hash all siblings in a proof into one digest, from the leaf up and left to right."""
    levels = transform(proof, lambda step: concat(step["before"], step["after"]))
    return sha2(array_join(levels, ""), 256)


class Manifest:
    """Reader for a manifest written by ``build_manifest``. ``root`` is None if it has no rows."""

    def __init__(self, spark: SparkSession, path: str):
        self._head = spark.read.parquet(f"{path}/head")
        self._leaves = spark.read.parquet(f"{path}/leaves")
        self._facts = self._head.first()
        pack_reader = spark.read.schema(
            "digest string, levels int, records map<string, array<string>>"
        )
        self._tiers = [
            pack_reader.parquet(f"{path}/packs/{tier}")
            for tier in range(self._facts.tiers)
        ]
        self.root: str | None = self._facts.root
        self.shape = TreeShape(self._facts.fanout, self._facts.pack_levels)

    def records(self) -> DataFrame:
        """Return the ``digest`` and ``children`` of each distinct internal node."""
        packs = reduce(DataFrame.union, self._tiers)
        return packs.select(explode("records").alias("digest", "children")).distinct()

    def prove(self, keys: DataFrame | None = None) -> DataFrame:
        """Return each leaf's key, carried columns, ``leaf``, ``subroot``, ``root`` and ``proof``.

        If given, ``keys`` must contain the key column and restricts the output to those leaves.
        Keys are deduplicated, and null or unknown keys are ignored. A proof has one step per level,
        from leaf to root, holding the concatenated siblings ``before`` and ``after`` the path.
        """
        leaves = self._leaves
        if keys is not None:
            requested_keys = prepare_lookup(
                keys.select(col(self._facts.key).alias("wanted")).distinct()
            )
            leaves = leaves.join(
                requested_keys, col("row")[self._facts.key] == col("wanted"), "semi"
            )

        empty_segments = f"CAST(array() AS array<{_PROOF_SEGMENT_TYPE}>) AS segments"
        root = self._head.selectExpr(
            "0L AS tree", "rank", "root AS digest", empty_segments
        )
        groups = leaves.selectExpr("0L AS tree", "tree AS rank", "0 AS row").distinct()
        subroots = self._descend(root, groups, self._tiers[self._facts.group_tiers :])
        subroots = subroots.selectExpr(
            "rank AS tree", "0L AS rank", "digest", "segments"
        )
        leaf_paths = self._descend(
            subroots, leaves, self._tiers[: self._facts.group_tiers]
        )

        proof_cols = {
            "leaf": col("digest"),
            "subroot": col("start"),
            "root": lit(self.root).cast("string"),
            "proof": reverse(flatten("segments")),
        }
        passthrough_cols = (
            name
            for name in leaves.select("row.*").columns
            if name.lower() not in proof_cols
        )
        columns = {name: col("row")[name] for name in passthrough_cols} | proof_cols
        return leaf_paths.select(
            *(column.alias(name) for name, column in columns.items())
        )

    def _descend(
        self, roots: DataFrame, requests: DataFrame, tiers: list[DataFrame]
    ) -> DataFrame:
        """Traverse from each tree's root ``digest`` to the nodes in ``requests`` (tree, rank, row).

        Each pack visited appends its part of the path to ``segments``. Above the lowest tier,
        requests are deduplicated by the leading digits of their rank.
        """
        span = self.shape.span
        frontier = roots.withColumn("start", col("digest"))
        for tier, packs in reversed(list(enumerate(tiers))):
            rank_prefixes = requests.selectExpr(
                "tree", f"rank div {span**tier} AS rank", "0 AS row"
            )
            request_batches = (
                (rank_prefixes.distinct() if tier else requests)
                .groupBy("tree", expr(f"rank div {span}").alias("pack_rank"))
                .agg(collect_list(struct("rank", "row")).alias("party"))
            )
            joined = (
                frontier.selectExpr(
                    "tree", "rank AS pack_rank", "start", "digest", "segments"
                )
                .join(request_batches, ["tree", "pack_rank"])
                .join(packs.hint("merge"), "digest")
            )
            traversals = inline(transform("party", lambda request: self._walk(request)))
            frontier = joined.select(
                "tree", "start", "segments", traversals
            ).withColumns(
                {
                    "digest": col("walk.digest"),
                    "segments": concat("segments", array("walk.segment")),
                }
            )
        return frontier

    def _walk(self, request: Column) -> Column:
        """Traverse a pack's ``records`` for one request, using one digit of its rank per level."""
        fanout = self.shape.fanout
        offset = request["rank"] % self.shape.span

        def descend_level(acc: Column, stride: Column) -> Column:
            child_index = (floor(offset / stride) % fanout).cast("int")

            def select_child(children: Column) -> Column:
                siblings = struct(
                    array_join(F.slice(children, 1, child_index), "").alias("before"),
                    array_join(F.slice(children, child_index + 2, fanout), "").alias(
                        "after"
                    ),
                )
                segment = concat(acc["segment"], array(siblings))
                return struct(
                    children[child_index].alias("digest"), segment.alias("segment")
                )

            return let(col("records")[acc["digest"]], select_child)

        strides = lit([fanout**level for level in range(self.shape.pack_levels)])
        initial = struct("digest", array().cast(_PROOF_SEGMENT_TYPE).alias("segment"))
        traversal = aggregate(
            reverse(F.slice(strides, 1, col("levels"))), initial, descend_level
        )
        return request.withField("walk", traversal)


def build_manifest(
    df: DataFrame,
    fields: Sequence[str],
    key_col: str,
    group_col: str,
    path: str | None = None,
    *,
    carried: Sequence[str] = (),
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Hash each row's ``fields`` and write the manifest to a new ``path`` or a scratch folder.

    Leaves are sorted by ``key_col`` within each group, and groups by ``group_col``, ascending with
    nulls first and strings compared bytewise. Every row becomes a leaf, including duplicates, and
    ties on the key are broken by digest. Values are hashed in full and never shuffled; an empty
    string hashes differently from null. The key and the ``carried`` columns, which should be small,
    are passed through to the proofs. All other columns are ignored.
    """
    spark = df.sparkSession
    path = path or scratch_folder(spark)
    hashed = df.select(
        col(group_col).alias("group"),
        struct(key_col, *carried).alias("row"),
        row_digest(*fields).alias("digest"),
    )
    numbered = number_rows(stored(hashed), ["group", col("row")[key_col], "digest"])
    groups = numbered.groupBy(col("group").alias("name")).agg(
        F.min("row_no").alias("first"), shape.height(count("*")).alias("height")
    )
    groups = number_rows(groups, ["name"], "tree").withColumn("tree", col("tree") - 1)
    top_height, max_height = groups.agg(
        shape.height(count("*")), F.max("height")
    ).first()
    joined = numbered.join(prepare_lookup(groups), col("group").eqNullSafe(col("name")))
    ranked = joined.selectExpr(
        "tree", "height", "row_no - first AS rank", "digest", "row"
    )
    ranked.write.parquet(f"{path}/leaves")

    subroots, group_tiers = _build_merkle_trees(
        spark.read.parquet(f"{path}/leaves"), max_height or 0, shape
    )
    top_leaves = subroots.selectExpr(
        "0L AS tree", f"{top_height} AS height", "tree AS rank", "digest"
    )
    root, top_tiers = _build_merkle_trees(top_leaves, top_height, shape)
    for tier, packs in enumerate(group_tiers + top_tiers):
        packs.dropDuplicates(["digest"]).write.parquet(f"{path}/packs/{tier}")
    metadata = {
        "key": key_col,
        "group_tiers": len(group_tiers),
        "tiers": len(group_tiers + top_tiers),
        **vars(shape),
    }
    root_summary = root.agg(F.max("digest").alias("root"), F.max("rank").alias("rank"))
    header = root_summary.withColumns(
        {name: lit(value) for name, value in metadata.items()}
    )
    header.write.parquet(f"{path}/head")
    return Manifest(spark, path)


def _build_merkle_trees(
    nodes: DataFrame, height: int, shape: TreeShape
) -> tuple[DataFrame, list[DataFrame]]:
    """Hash nodes (tree, height, rank, digest) bottom-up; return the roots and each tier's packs.

    A shorter tree propagates its root through the remaining tiers in zero-level packs.
    """

    def build_record(children: Column) -> Column:
        digest = sha2(array_join(children, ""), 256)
        return struct(digest.alias("digest"), children.alias("children"))

    def hash_level(pack: Column, _: Column) -> Column:
        starts = sequence(lit(1), size(pack["nodes"]), lit(shape.fanout))
        chunks = transform(
            starts, lambda start: F.slice(pack["nodes"], start, shape.fanout)
        )
        return let(
            transform(chunks, build_record),
            lambda parents: struct(
                parents["digest"].alias("nodes"),
                concat(parents, pack["records"]).alias("records"),
            ),
        )

    sorted_digests = sort_array(collect_list(struct("rank", "digest")))["digest"].alias(
        "nodes"
    )
    initial = struct("nodes", array().cast(_RECORDS_TYPE).alias("records"))
    packs = []
    for tier in shape.tiers(height):
        remaining_levels = greatest(col("height") - tier * shape.pack_levels, lit(0))
        tier_packs = stored(
            nodes.groupBy(
                "tree", "height", expr(f"rank div {shape.span}").alias("pack_rank")
            )
            .agg(sorted_digests)
            .withColumn("levels", least(remaining_levels, lit(shape.pack_levels)))
            .withColumn(
                "pack", aggregate(array_repeat(lit(0), "levels"), initial, hash_level)
            )
            .select(
                "tree",
                "height",
                col("pack_rank").alias("rank"),
                col("pack.nodes")[0].alias("digest"),
                "levels",
                map_from_entries(array_distinct("pack.records")).alias("records"),
            )
        )
        packs.append(tier_packs.select("digest", "levels", "records"))
        nodes = tier_packs.select("tree", "height", "rank", "digest")
    return nodes, packs
