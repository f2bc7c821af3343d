"""Find candidate pairs of similar sets with the size-aware overlap join of Deng, Tao and Li (2018).

A set's *signature* is its rarest elements: as many as a matching set can be missing, plus
``subset_size``. Similar sets therefore share at least ``subset_size`` signature elements.

* A *light* set, no larger than the size boundary, enumerates all signature subsets of that size.
  Light sets that share a subset are candidates, regardless of their posting list lengths.
* A *heavy* set would have too many subsets. Instead, it scans the posting lists of its signature
  elements and counts its co-occurrences with every other set.

Both are represented as *entries* in buckets whose ``key`` is a subset or an element. An entry's
``probes`` flag is true if its set still needs to scan that bucket.
"""

from dataclasses import dataclass
from itertools import accumulate
from math import factorial, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    log2,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.heavy_keys import skew_aware_join
from tillwatch.llm.tables import stored
from tillwatch.llm.words import count_hashes

ENTRIES_PER_LANE = 2000
PARITY_WORDS = 16

# Elements that occur in at most this many sets are not worth sorting by frequency.
_RARE = 4
# Costs are measured in posting reads. Storing and shuffling an entry costs far more than reading
# it. The scan cost of a long list is capped, since it is pruned once its sets are connected.
_ENTRY_COST = 32
_CROWDED_LIST = 256
_SIZE_CLASSES_PER_DOUBLING = 8


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for matching sets whose Jaccard similarity is at least ``percent``.

    ``subset_size`` and ``boundary`` (the maximum light set size) affect performance, not results.
    By default, the boundary is chosen to minimise the estimated cost.
    """

    percent: int = 80
    subset_size: int = 2
    boundary: int | None = None

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.subset_size < 1:
            raise ValueError(f"not a usable overlap: {self}")

    def slack(self, size: Column) -> Column:
        """Return how many elements of a set of this size can be missing from a matching set."""
        return floor(size * (100 - self.percent) / 100)


def build_signature_postings(sets: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Build an inverted index of signatures from materialised sets (set_no, doc_id, size, elements).

    Each posting has the element as ``key``, its signature position as ``place`` and the posting
    list's ``length``. Lists with fewer than two sets are dropped.
    """
    counts = count_hashes(
        sets.select("elements"), lambda lists: lists.flatten().to_numpy()
    )
    frequent = stored(counts.filter(col("frequency") > _RARE))
    set_elements = sets.select("set_no", explode("elements").alias("hash"))
    by_frequency = sort_array(collect_list(struct("frequency", "hash")))["hash"]
    frequent_by_set = skew_aware_join(
        set_elements, frequent, "hash", "frequency"
    ).groupBy("set_no")
    suffix = coalesce("tail", array())
    # Pad all sets with the same elements, so very small matching sets still share a full subset.
    padding = array(*map(lit, range(settings.subset_size - 1)))
    ordered = concat(array_except("elements", suffix), suffix, padding)
    signature_length = (settings.slack(col("size")) + settings.subset_size).cast("int")
    postings = stored(
        sets.join(
            stored(frequent_by_set.agg(by_frequency.alias("tail"))), "set_no", "left"
        ).select(
            "set_no",
            "doc_id",
            "size",
            posexplode(F.slice(ordered, 1, signature_length)).alias("place", "key"),
        )
    )
    list_lengths = postings.groupBy("key").agg(count("*").alias("length"))
    return stored(
        skew_aware_join(
            postings, stored(list_lengths.filter("length > 1")), "key", "length"
        )
    )


def choose_size_boundary(postings: DataFrame, settings: OverlapSettings) -> int:
    """Return the size cutoff that maximises the savings of subset enumeration over list scans."""
    set_stats = postings.groupBy("set_no", "size").agg(
        count("*").cast("double").alias("shared"),
        F.sum(_ENTRY_COST + least("length", lit(_CROWDED_LIST))).alias("scanning"),
    )
    num_permutations = prod(col("shared") - i for i in range(settings.subset_size))
    enumeration_cost = _ENTRY_COST * num_permutations / factorial(settings.subset_size)
    # Size classes grow geometrically, so at most a few hundred rows are collected.
    size_classes = set_stats.groupBy(
        ceil(_SIZE_CLASSES_PER_DOUBLING * log2("size"))
    ).agg(
        F.max("size").alias("largest"),
        F.sum(col("scanning") - enumeration_cost).alias("saving"),
    )
    sorted_classes = sorted(size_classes.collect())
    savings = list(accumulate((row.saving for row in sorted_classes), initial=0))
    return [0, *(row.largest for row in sorted_classes)][savings.index(max(savings))]


def build_bucket_entries(postings: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Build bucket entries from the subsets of light sets and the postings that heavy sets scan.

    ``hits`` is the number of shared elements implied by a match in the bucket. ``reach`` is the
    maximum size of a set that can match if this entry completes the pair's first shared subset.
    ``priority`` is highest for the set with the most widely shared signature, such as the
    original of many edited copies.
    """
    boundary = settings.boundary
    if boundary is None:
        boundary = choose_size_boundary(postings, settings)
    size = col("size")
    subset_size = settings.subset_size
    centrality = floor(
        2**20 * F.sum(log2("length")) / (settings.slack(size) + subset_size)
    )
    priority = shiftleft(centrality, 32) + shiftrightunsigned(xxhash64("set_no"), 32)
    signatures = stored(
        postings.groupBy("set_no", "doc_id", "size").agg(
            priority.alias("priority"),
            sort_array(collect_list(struct("place", "key"))).alias("signature"),
        )
    )
    set_cols = signatures.columns[:-1]
    heavy_match_candidates = signatures.filter(
        100 * size >= settings.percent * (boundary + 1)
    )
    element_entries = heavy_match_candidates.select(
        *set_cols,
        inline("signature"),
        lit(1).alias("hits"),
        (size > boundary).alias("probes"),
    )
    subset_entries = _enumerate_subsets(
        signatures.filter(size <= boundary), subset_size
    ).select(
        *set_cols,
        "place",
        "key",
        lit(subset_size).alias("hits"),
        lit(True).alias("probes"),
    )
    max_overlap = least(size, size - col("place") + subset_size - 1)
    max_match_size = (
        floor(max_overlap * (100 + settings.percent) / settings.percent) - size
    )
    return (
        element_entries.unionByName(subset_entries)
        .withColumn("reach", max_match_size)
        .drop("place")
    )


def _enumerate_subsets(signatures: DataFrame, subset_size: int) -> DataFrame:
    """Return one row per subset, with its hash (``key``) and last element position (``place``)."""
    subsets = signatures.withColumns({"key": lit(0).cast("long"), "used": lit(0)})
    for remaining in reversed(range(subset_size)):
        first = col("used") + 1
        last = F.size("signature") - remaining
        subsets = subsets.withColumn(
            "used", explode(when(first <= last, sequence(first, last)))
        )
        element = element_at("signature", col("used"))
        subsets = subsets.withColumns(
            {"key": xxhash64("key", element["key"]), "place": element["place"]}
        )
    return subsets


def find_active_buckets(entries: DataFrame) -> DataFrame:
    """Return the buckets where a probe could still merge two different ``component_id`` values.

    ``major`` is the component with the most ``members`` in the bucket; ``outsiders`` counts the
    members of all other components.
    """
    component_stats = entries.groupBy("key", "component_id").agg(
        count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.max(when(col("probes"), col("priority"))).alias("top_priority"),
    )
    buckets = component_stats.groupBy("key").agg(
        F.sum("members").alias("members"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        max_by("component_id", "members").alias("major"),
        F.min("least_size").alias("least_size"),
        F.max("top_priority").alias("top_priority"),
    )
    return buckets.filter((col("outsiders") > 0) & col("top_priority").isNotNull())


def generate_candidate_pairs(
    entries: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Return cross-component (``prober``, ``partner``) pairs that share enough elements.

    Entries must include their active bucket's columns, and ``is_due`` marks those that probe in
    this round. Large buckets are salted, and each pair keeps one salt value as its ``lane``. The
    majority component probes only other components, so its members are never joined to each other.

    Entries may include a ``parity`` bitmap, an array of words in which each set element toggles one
    bit. The Hamming distance between bitmaps is a lower bound on the size of the sets' symmetric
    difference (Sandes, Teodoro and Melo 2020), which prunes most near misses during the join.
    """
    num_salts = ceil(col("members") / ENTRIES_PER_LANE)
    in_majority = col("component_id") == col("major")
    payload = struct("set_no", "component_id", "size", "reach", "is_due")
    bitmap_filter = lit(True)
    if "parity" in entries.columns:
        payload = payload.withField("parity", col("parity"))
        hamming_distance = sum(
            expr(f"bit_count(a.parity[{n}] ^ b.parity[{n}])")
            for n in range(PARITY_WORDS)
        )
        total_size = col("a.size") + col("b.size")
        bitmap_filter = (100 + settings.percent) * hamming_distance <= (
            100 - settings.percent
        ) * total_size
    probe_side = entries.filter("is_due").select(
        "key",
        in_majority.alias("for_major"),
        explode(sequence(lit(0), num_salts - 1)).alias("lane"),
        "hits",
        payload.alias("a"),
    )
    index_side = entries.select(
        "key",
        explode(when(in_majority, lit([False])).otherwise(lit([False, True]))).alias(
            "for_major"
        ),
        pmod(xxhash64("set_no"), num_salts).alias("lane"),
        payload.alias("b"),
    )
    matches = probe_side.join(index_side, ["key", "for_major", "lane"]).filter(
        "a.component_id != b.component_id AND a.size <= b.reach AND b.size <= a.reach"
        " AND (NOT b.is_due OR a.set_no < b.set_no)"
    )
    return (
        matches.filter(bitmap_filter)
        .groupBy(col("a.set_no").alias("prober"), col("b.set_no").alias("partner"))
        .agg(F.sum("hits").alias("hits"), F.max("lane").alias("lane"))
        .filter(col("hits") >= settings.subset_size)
        .drop("hits")
    )
