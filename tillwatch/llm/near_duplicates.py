"""Group near-duplicate documents using tensored MinHash banding and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated to their smallest id.
2. Banding builds a spanning tree of candidate edges for each bucket, and every edge is verified.
3. A bucket is resolved if all its members end up in one connected component. Otherwise, two
   members may still match each other even though neither matched the bucket leader. Comparing all
   pairs would be quadratic, so the affected components are resolved with the exact prefix filter of
   Xiao et al. (2008): with shingles ordered rarest first, the prefixes of matching sets overlap.
"""

from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from tillwatch.llm.banding import Banding, bucket_links
from tillwatch.llm.batches import map_slices, ranges
from tillwatch.llm.columns import text_or_empty
from tillwatch.llm.components import (
    get_cross_component_edges,
    merge_components,
    with_component,
)
from tillwatch.llm.tables import prepare_ids_for_join, stored
from tillwatch.llm.words import (
    Frequencies,
    HashLists,
    count_hashes,
    distinct,
    non_whitespace,
    hash_shingles,
    hash_words,
)

_HOLDERS_PER_LANE = 2000


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for matching documents whose shingle Jaccard similarity is at least ``percent``.

    ``miss_rate`` is the false negative rate of banding for a pair exactly at the threshold; it
    drops sharply at higher similarities.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100 or self.miss_rate <= 0:
            raise ValueError(f"not a usable likeness: {self}")


def find_near_duplicate_groups(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of ``documents``.

    Text is tokenised on ASCII whitespace, with A to Z lower-cased, and shingles are compared by
    64-bit hash. ``component_id`` is the smallest id in the connected component, and that document
    is kept. A text shorter than a shingle yields one shingle. A null or blank text yields none and
    matches nothing. Rows that share an id count as one document, which matches whenever any of its
    texts does. A row with a null id matches nothing, has no component and is kept. Texts are never
    truncated, and empty input produces empty output.
    """
    banding = Banding.for_similarity(settings.percent / 100, settings.miss_rate)
    texts = documents.select("doc_id", text_or_empty("text").alias("text"))
    sketches = stored(_build_sketches(texts, settings, banding))
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    canonical_docs = stored(
        valid_sketches.groupBy("digest", "halves").agg(F.min("doc_id").alias("doc_id"))
    )
    duplicate_edges = valid_sketches.select("digest", col("doc_id").alias("left")).join(
        canonical_docs.select("digest", col("doc_id").alias("right")), "digest"
    )

    candidates = stored(bucket_links(canonical_docs, banding))
    candidate_texts = texts.join(
        prepare_ids_for_join(_get_edge_endpoints(candidates, "doc_id")),
        "doc_id",
        "left_semi",
    )
    sets = stored(_build_shingle_sets(candidate_texts.distinct(), settings))
    components = merge_components(_confirmed(candidates, sets, settings))

    unresolved_components = _get_edge_endpoints(
        get_cross_component_edges(candidates, components), "component_id"
    )
    doc_components = with_component(
        sets.select("doc_id").distinct(), components, "doc_id", "component_id"
    )
    unresolved_docs = doc_components.join(
        prepare_ids_for_join(unresolved_components), "component_id", "left_semi"
    )
    prefixes = _build_prefixes(
        sets.join(prepare_ids_for_join(unresolved_docs), "doc_id"), settings
    )
    # Compare with each shingle's most central document first, so few pairs need the exhaustive pass.
    postings = _find_cross_component_postings(stored(prefixes))
    components = merge_components(
        _confirmed(_pairs_with_centre(postings), sets, settings), components
    )
    postings = _find_cross_component_postings(
        stored(with_component(postings, components, "doc_id", "component_id"))
    )
    remaining_edges = _confirmed(_pairs_across_components(postings), sets, settings)
    components = merge_components(
        remaining_edges.unionByName(duplicate_edges.drop("digest")), components
    )

    shingle_counts = sketches.select("doc_id", "n_shingles")
    grouped = with_component(shingle_counts, components, "doc_id", "component_id")
    return grouped.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving all columns.

    If several rows share a kept id, keep the one whose text sorts first. Null-id rows are all kept.
    """
    groups = find_near_duplicate_groups(documents, settings).filter(
        col("doc_id").isNotNull()
    )
    id_counts = groups.groupBy("doc_id", "kept").count()
    affected_ids = stored(id_counts.filter(~col("kept") | (col("count") > 1)))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        lookup = prepare_ids_for_join(ids.select("doc_id"))
        return documents.join(lookup, documents["doc_id"] == lookup["doc_id"], how)

    unaffected = filter_by_ids(affected_ids, "left_anti")
    duplicate_ids = affected_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected
    first_row = min_by(struct("*"), text_or_empty("text")).alias("row")
    return unaffected.union(
        filter_by_ids(duplicate_ids, "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
        .select("row.*")
    )


class _Shingler:
    def __init__(self, settings: SimilaritySettings):
        self._alphabet = non_whitespace()
        self._width = settings.shingle_words

    def sets(self, texts: pa.Array) -> HashLists:
        return distinct(hash_shingles(hash_words(texts, self._alphabet), self._width))[
            0
        ]


def _build_sketches(
    texts: DataFrame, settings: SimilaritySettings, banding: Banding
) -> DataFrame:
    shingler = _Shingler(settings)

    def sketch_batch(batch: pa.Array) -> list[tuple]:
        sets = shingler.sets(batch)
        return [
            (
                end - start,
                blake2b(sets.values[start:end], digest_size=16).digest(),
                keys.tobytes(),
            )
            for (start, end), keys in zip(
                pairwise(sets.borders), banding.half_keys(sets)
            )
        ]

    sketch_col = map_slices(
        col("text"), sketch_batch, "n_shingles long, digest binary, halves binary"
    )
    sketches = texts.select(col("doc_id").cast("long"), sketch_col.alias("sketch"))
    return sketches.select("doc_id", "sketch.*")


def _build_shingle_sets(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    shingler = _Shingler(settings)

    def shingle_batch(batch: pa.Array) -> pa.Array:
        sets = shingler.sets(batch)
        return pa.ListArray.from_arrays(
            sets.borders.astype(np.int32), sets.values.view(np.int64)
        )

    shingles = map_slices(col("text"), shingle_batch, "array<long>").alias("shingles")
    return texts.select(col("doc_id").cast("long"), shingles).withColumn(
        "size", size("shingles").cast("long")
    )


def _get_edge_endpoints(edges: DataFrame, name: str) -> DataFrame:
    return edges.select(explode(array("left", "right")).alias(name)).distinct()


def _confirmed(
    pairs: DataFrame, sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Filter pairs by exact Jaccard similarity: 100 * intersection size >= percent * union size."""
    for side in ("left", "right"):
        side_sets = sets.select(
            col("doc_id").alias(side), col("shingles").alias(f"{side}_set")
        )
        pairs = pairs.join(side_sets, side)
    intersection_size = size(array_intersect("left_set", "right_set")).cast("long")
    total_size = size("left_set").cast("long") + size("right_set")
    is_similar = (
        100 + settings.percent
    ) * intersection_size >= settings.percent * total_size
    return pairs.filter(is_similar).select("left", "right")


def _build_prefixes(sets: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return each set's prefix: its rarest shingles, one more than a matching set can be missing.

    ``reach`` is the maximum size of a set that can still match if this is the first shingle the
    two sets share.
    """
    counts = count_hashes(
        sets.select("shingles"), lambda lists: lists.flatten().to_numpy()
    )
    total = sets.agg(F.sum("size")).first()[0] or 0
    frequencies = Frequencies(counts, total, floor=4)
    percent = settings.percent

    def extract_prefixes(batches):
        for batch in batches:
            shingles, sizes = (
                batch["shingles"].flatten().to_numpy(),
                batch["size"].to_numpy(),
            )
            lengths = sizes * (100 - percent) // 100 + 1
            # Sets are stored in hash order, so a stable sort breaks ties consistently across sets.
            prefixes = [
                hashes[np.argsort(frequencies.of(hashes), kind="stable")[:length]]
                for hashes, length in zip(np.split(shingles, np.cumsum(sizes)), lengths)
            ]
            row_indices = np.repeat(np.arange(len(batch)), lengths)
            remaining = sizes[row_indices] - ranges(np.zeros_like(lengths), lengths)
            max_match_size = remaining * (100 + percent) // percent - sizes[row_indices]
            rows = batch.select(["doc_id", "component_id", "size"]).take(row_indices)
            yield rows.append_column(
                "shingle", pa.array(np.concatenate(prefixes))
            ).append_column("reach", pa.array(max_match_size))

    schema = "doc_id long, component_id long, size long, shingle long, reach long"
    return sets.mapInArrow(extract_prefixes, schema)


def _find_cross_component_postings(prefixes: DataFrame) -> DataFrame:
    """Return postings for prefix shingles found in multiple components, with per-shingle stats.

    ``centre`` is the posting with the highest ``reach`` to ``size`` ratio, ``major`` the component
    with the most postings, and ``lanes`` the number of salt values used for the pairing join.
    """
    postings = prefixes.select("shingle", "doc_id", "component_id", "size", "reach")
    max_size_ratio = (col("reach") / col("size")).alias("room")
    component_stats = postings.groupBy("shingle", "component_id").agg(
        count("*").alias("holders"),
        F.min("size").alias("least_size"),
        F.max(struct(max_size_ratio, "doc_id", "component_id", "size", "reach")).alias(
            "centre"
        ),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        count("*").alias("components"),
        F.min("least_size").alias("least_size"),
        F.max("centre").alias("centre"),
        max_by("component_id", "holders").alias("major"),
        ceil(F.sum("holders") / _HOLDERS_PER_LANE).alias("lanes"),
    )
    shared_shingles = stored(shingle_stats.filter(col("components") > 1))
    return postings.join(shared_shingles, "shingle").filter(
        col("reach") >= col("least_size")
    )


def _is_candidate_pair(other_col: str) -> Column:
    return (
        (col("component_id") != col(f"{other_col}.component_id"))
        & (col("size") <= col(f"{other_col}.reach"))
        & (col(f"{other_col}.size") <= col("reach"))
    )


def _distinct_pairs(matches: DataFrame, other_col: str) -> DataFrame:
    id_cols = ("doc_id", f"{other_col}.doc_id")
    return matches.select(
        greatest(*id_cols).alias("left"), least(*id_cols).alias("right")
    ).distinct()


def _pairs_with_centre(postings: DataFrame) -> DataFrame:
    return _distinct_pairs(postings.filter(_is_candidate_pair("centre")), "centre")


def _pairs_across_components(postings: DataFrame) -> DataFrame:
    """Return all pairs that could merge two components; one side is outside the largest one."""
    minority_postings = postings.filter(col("component_id") != col("major")).withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    salted_postings = postings.select(
        "shingle",
        pmod(xxhash64("doc_id"), "lanes").alias("lane"),
        struct("doc_id", "component_id", "size", "reach").alias("other"),
    )
    matches = minority_postings.join(salted_postings, ["shingle", "lane"]).filter(
        _is_candidate_pair("other")
    )
    return _distinct_pairs(matches, "other")
