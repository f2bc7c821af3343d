"""Find near-duplicate documents with an exact Jaccard similarity join on word n-gram sets.

A prefix filter prunes documents with too many unique n-grams, and identical sets are deduplicated.
The size-aware join in ``overlap_join`` generates candidate pairs from the rest, which are then
verified against the full sets.

Text is tokenized on ASCII whitespace, with A to Z lowercased, and n-grams are compared by 64-bit
hash. Text is never truncated; a text with fewer words than the n-gram size forms a single n-gram.
Rows with null or blank text, or a null id, match nothing. Rows that share an id are treated as one
document, which matches whenever any of its texts does. Only ``doc_id`` and ``text`` are read, and
empty input produces an empty result.
"""

from hashlib import blake2b
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_and,
    col,
    explode,
    floor,
    greatest,
    least,
    monotonically_increasing_id,
    size,
    struct,
    zeroifnull,
)

from tillwatch.functions.draws import random_uniform
from tillwatch.llm.batches import map_slices, ranges
from tillwatch.llm.columns import text_or_empty
from tillwatch.llm.components import merge_components, with_component
from tillwatch.llm.heavy_keys import skew_aware_join
from tillwatch.llm.overlap_join import (
    PARITY_WORDS,
    OverlapSettings,
    build_bucket_entries,
    generate_candidate_pairs,
    find_active_buckets,
    build_signature_postings,
)
from tillwatch.llm.tables import prepare_ids_for_join, stored
from tillwatch.llm.words import (
    Alphabet,
    HashLists,
    distinct,
    non_whitespace,
    hash_shingles,
    hash_words,
)

# A set's prefix extends past the n-grams a match may be missing by 1 / _HEAD_MARGIN of the set.
_HEAD_MARGIN = 20
# Comparison budget per entry in the first round, and the budget's growth factor per round.
_FIRST_BUDGET = 2
_BUDGET_GROWTH = 3
# Above this many comparisons per entry, joining in the parity bitmaps is worth the cost.
_MEETINGS_FOR_PARITY = 32


class _Corpus(NamedTuple):
    """Per-row set sizes, exact-duplicate edges, and the sets that may have further matches."""

    sizes: DataFrame
    copies: DataFrame
    sets: DataFrame


def find_jaccard_edges(
    documents: DataFrame,
    ngram_size: int = 5,
    overlap: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Return the similarity edges between documents, as ids ``left`` and ``right``.

    ``common`` and ``united`` are the intersection and union sizes of the two n-gram sets. Documents
    with identical sets are represented by the smallest id, which has an edge to each duplicate.
    All edges between distinct sets are returned, so a large near-duplicate cluster produces
    quadratically many; ``find_jaccard_components`` avoids enumerating them.
    """
    corpus = _prepare_corpus(documents, ngram_size, overlap)
    entries = build_bucket_entries(
        build_signature_postings(corpus.sets, overlap), overlap
    ).withColumns({"component_id": col("doc_id"), "is_due": col("probes")})
    active_entries = stored(
        skew_aware_join(entries, stored(find_active_buckets(entries)), "key", "members")
    )
    edges = _confirmed(
        generate_candidate_pairs(active_entries, overlap), corpus.sets, overlap
    )
    return edges.unionByName(corpus.copies).distinct()


def find_jaccard_components(
    documents: DataFrame,
    ngram_size: int = 5,
    overlap: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) per row.

    Sets probe in rounds, most central first, and pairs already in the same component are skipped.
    The cost of a near-duplicate cluster is therefore linear in its size. Only sets that almost
    match but remain in different components end up being compared exhaustively.
    """
    corpus = _prepare_corpus(documents, ngram_size, overlap)
    entries = build_bucket_entries(
        build_signature_postings(corpus.sets, overlap), overlap
    )
    components = merge_components(corpus.copies.select("left", "right"))
    budget = 0
    for round_index in count():
        entries = with_component(entries, components, "doc_id", "component_id")
        buckets = stored(find_active_buckets(entries))
        comparisons = col("members").cast("double") * col("outsiders")
        num_entries, num_comparisons = buckets.agg(
            F.sum("members"), F.sum(comparisons)
        ).first()
        if not num_entries:
            break
        budget = max(_BUDGET_GROWTH * budget, _FIRST_BUDGET * num_entries)
        active_entries = skew_aware_join(entries, buckets, "key", "members")
        active_entries = stored(
            active_entries.filter(col("reach") >= col("least_size"))
        )
        if num_comparisons <= budget:
            flagged = active_entries.withColumn("is_due", col("probes"))
        else:
            flagged = _mark_probe_sets(
                active_entries,
                round_index,
                budget / num_comparisons if round_index else 0.0,
            )
        if round_index and num_comparisons > _MEETINGS_FOR_PARITY * num_entries:
            flagged = flagged.join(corpus.sets.select("set_no", "parity"), "set_no")
        edges = _confirmed(
            generate_candidate_pairs(flagged, overlap), corpus.sets, overlap
        )
        components = merge_components(edges.select("left", "right"), components)
        if num_comparisons <= budget:
            break
        entries = flagged.filter(~col("is_due")).select(entries.columns)
    return with_component(corpus.sizes, components, "doc_id", "component_id")


def _mark_probe_sets(
    entries: DataFrame, round_index: int, fraction: float
) -> DataFrame:
    """Flag sets to probe: those ranked first in all their buckets, plus a random ``fraction``."""
    is_top_priority = bool_and(col("priority") == col("top_priority")).alias("leads")
    pending = entries.filter("probes").groupBy("set_no").agg(is_top_priority)
    selected = pending.filter(
        col("leads") | (random_uniform(col("set_no"), round_index, "wave") < fraction)
    )
    flagged = entries.join(
        prepare_ids_for_join(selected.select("set_no", "leads")), "set_no", "left"
    )
    return flagged.withColumn("is_due", col("probes") & col("leads").isNotNull())


def _confirmed(
    candidates: DataFrame, sets: DataFrame, overlap: OverlapSettings
) -> DataFrame:
    """Return the candidate pairs whose full sets meet the Jaccard threshold.

    Each probe set is replicated once for each of its ``lane`` values.
    """

    def alias_sets(name: str) -> DataFrame:
        return sets.select(col("set_no").alias(name), struct("*").alias(f"{name}_set"))

    pairs = stored(candidates)
    probe_sets = alias_sets("prober").join(
        prepare_ids_for_join(pairs.select("prober", "lane").distinct()), "prober"
    )
    paired_sets = pairs.join(alias_sets("partner"), "partner").join(
        probe_sets, ["prober", "lane"]
    )
    id_cols = ("prober_set.doc_id", "partner_set.doc_id")
    intersection_size = size(
        array_intersect("prober_set.elements", "partner_set.elements")
    ).cast("long")
    # The explode stops the optimizer from recomputing the intersection for every reference to it.
    pair_sizes = paired_sets.select(
        least(*id_cols).alias("left"),
        greatest(*id_cols).alias("right"),
        explode(array(intersection_size)).alias("common"),
        (col("prober_set.size") + col("partner_set.size")).alias("sizes"),
    )
    edges = pair_sizes.withColumn("united", col("sizes") - col("common")).drop("sizes")
    return edges.filter(100 * col("common") >= overlap.percent * col("united"))


def _prepare_corpus(
    documents: DataFrame, ngram_size: int, overlap: OverlapSettings
) -> _Corpus:
    texts = documents.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    summaries = stored(_build_set_summaries(texts, ngram_size, overlap.percent))
    valid_summaries = summaries.filter(col("doc_id").isNotNull() & (col("size") > 0))
    candidates = stored(_filter_by_shared_prefix(valid_summaries, overlap))
    canonical_docs = stored(
        candidates.groupBy("digest").agg(
            F.min("doc_id").alias("left"), F.count("*").alias("rows")
        )
    )
    duplicate_edges = (
        skew_aware_join(candidates, canonical_docs.filter("rows > 1"), "digest", "rows")
        .filter(col("doc_id") != col("left"))
        .selectExpr("left", "doc_id AS right", "size AS common", "size AS united")
    )
    canonical_texts = texts.join(
        prepare_ids_for_join(canonical_docs.selectExpr("left AS doc_id")),
        "doc_id",
        "left_semi",
    )
    sizes = summaries.selectExpr("doc_id", "size AS n_shingles")
    return _Corpus(
        sizes, duplicate_edges, stored(_build_full_sets(canonical_texts, ngram_size))
    )


def _filter_by_shared_prefix(
    summaries: DataFrame, overlap: OverlapSettings
) -> DataFrame:
    """Keep rows whose prefix (``head``) shares enough n-grams with other prefixes to allow a match.

    If two sets match, their first common n-grams appear in both prefixes, and there are at least as
    many of these as the smaller set's prefix margin.
    """
    ngram_counts = (
        summaries.select("row_no", explode("head").alias("element"))
        .groupBy("element")
        .agg(F.min("row_no").alias("row_no"), F.count("*").alias("holders"))
    )
    unique_counts = (
        ngram_counts.filter("holders = 1")
        .groupBy("row_no")
        .agg(F.count("*").alias("own"))
    )
    min_match_size = col("size") - overlap.slack(col("size"))
    shared_count = col("head_size") - zeroifnull("own")
    return (
        summaries.join(unique_counts, "row_no", "left")
        .filter(shared_count > floor(min_match_size / _HEAD_MARGIN))
        .select("doc_id", "size", "digest")
    )


def _build_ngram_sets(
    texts: pa.Array, alphabet: Alphabet, ngram_size: int
) -> HashLists:
    return distinct(hash_shingles(hash_words(texts, alphabet), ngram_size))[0]


def _build_set_summaries(texts: DataFrame, ngram_size: int, percent: int) -> DataFrame:
    """Compute each row's set ``size``, ``digest`` and prefix of smallest hashes (``head``)."""
    alphabet = non_whitespace()

    def summarize_batch(batch: pa.Array) -> pa.Array:
        sets = _build_ngram_sets(batch, alphabet, ngram_size)
        sizes = np.diff(sets.borders)
        prefix_sizes = np.minimum(
            sizes, sizes * (100 - percent) // 100 + 1 + sizes // _HEAD_MARGIN
        )
        prefixes = HashLists(
            sets.values[ranges(sets.borders[:-1], prefix_sizes)],
            np.r_[0, prefix_sizes.cumsum()],
        )
        digests = [
            blake2b(sets.values[start:end], digest_size=16).digest()
            for start, end in pairwise(sets.borders)
        ]
        fields = {
            "size": sizes,
            "digest": digests,
            "head_size": prefix_sizes,
            "head": prefixes.as_lists(),
        }
        return pa.record_batch(fields).to_struct_array()

    schema = "size long, digest binary, head_size long, head array<long>"
    summaries = texts.select(
        "doc_id", map_slices(col("text"), summarize_batch, schema).alias("outline")
    )
    return summaries.select(
        monotonically_increasing_id().alias("row_no"), "doc_id", "outline.*"
    )


def _build_full_sets(texts: DataFrame, ngram_size: int) -> DataFrame:
    alphabet = non_whitespace()

    def build_batch_sets(batch: pa.Array) -> pa.Array:
        sets = _build_ngram_sets(batch, alphabet, ngram_size)
        parity = np.zeros(len(batch) * PARITY_WORDS, np.uint64)
        word_index = (sets.values >> 6).view(np.int64) % PARITY_WORDS
        np.bitwise_xor.at(
            parity, sets.owners() * PARITY_WORDS + word_index, 1 << (sets.values & 63)
        )
        bitmaps = HashLists(parity, np.arange(len(batch) + 1) * PARITY_WORDS).as_lists()
        fields = {
            "size": np.diff(sets.borders),
            "elements": sets.as_lists(),
            "parity": bitmaps,
        }
        return pa.record_batch(fields).to_struct_array()

    schema = "size long, elements array<long>, parity array<long>"
    full_sets = texts.select(
        "doc_id", map_slices(col("text"), build_batch_sets, schema).alias("whole")
    )
    return full_sets.select(
        monotonically_increasing_id().alias("set_no"), "doc_id", "whole.*"
    )
