"""Test the size-aware Jaccard join against an all-pairs comparison on synthetic texts."""

import re
from itertools import combinations
from random import Random
from unittest import mock

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    run_corpus_sql,
    documents,
    generate_text,
    table,
)
from tests.llm.test_near_duplicates import brute_force, edited
from tests.support import assert_same_rows, collect_sorted
from tillwatch.llm import heavy_keys, jaccard_join, overlap_join, queries, queries_sql
from tillwatch.llm.jaccard_join import find_jaccard_components, find_jaccard_edges
from tillwatch.llm.near_duplicates import SimilaritySettings
from tillwatch.llm.overlap_join import OverlapSettings, choose_size_boundary


def generate_overlapping_texts(seed):
    rng = Random(seed)
    unique_words = [f"w{i}" for i in range(400)]
    base = generate_text(rng, 150)
    short_prefix = generate_text(rng, 30)
    long_prefix = generate_text(rng, 80)
    texts = [
        *(edited(rng, base, rng.randrange(6)) for _ in range(100)),
        *(f"{short_prefix} {generate_text(rng, rng.randrange(6))}" for _ in range(40)),
        *(
            f"{long_prefix} {generate_text(rng, rng.randrange(3, 40))}"
            for _ in range(50)
        ),
        *(" ".join(unique_words[start : start + 60]) for start in range(100, 300, 6)),
        *(
            " ".join(unique_words[:length])
            for length in (29, 24, 20, 9, 8, 6, 5, 4, 3, 2, 1)
        ),
        *(*EDGE_CASE_TEXTS, "A b", "a\vB", "a b \0", "É x", "é x", "a\xa0b"),
    ]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def as_if_crowded():
    with (
        mock.patch.object(overlap_join, "ENTRIES_PER_LANE", 7),
        mock.patch.object(heavy_keys, "MIN_HEAVY_ROWS", 20),
    ):
        yield


def test_components_match_brute_force(spark, as_if_crowded):
    long_text = generate_text(Random(1), 50_000)
    texts = [*generate_overlapping_texts(3), long_text, f"{long_text} end"]
    docs_df = documents(spark, texts, "size", "component_id", "left")
    actual = collect_by_id(
        find_jaccard_components(docs_df, 5, OverlapSettings(boundary=28)),
        "n_shingles",
        "component_id",
    )
    assert actual == [row[:2] for row in brute_force(texts, SimilaritySettings(5, 80))]


@pytest.mark.parametrize(
    ("words", "overlap"),
    [
        (5, OverlapSettings()),
        (5, OverlapSettings(boundary=1000)),
        (1, OverlapSettings(50, 3, 9)),
    ],
)
def test_edges_match_brute_force_for_any_size_boundary(
    spark, as_if_crowded, words, overlap
):
    texts = generate_overlapping_texts(4)
    first_id_by_shingles = {}
    expected = []
    for doc_id, text in enumerate(texts):
        tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - words + 1, 1) if tokens else 0)
        shingles = frozenset(tuple(tokens[start : start + words]) for start in starts)
        if shingles and first_id_by_shingles.setdefault(shingles, doc_id) != doc_id:
            expected.append(
                (first_id_by_shingles[shingles], doc_id, len(shingles), len(shingles))
            )
    for (a, left_id), (b, right_id) in combinations(first_id_by_shingles.items(), 2):
        if 100 * len(a & b) >= overlap.percent * len(a | b):
            expected.append((left_id, right_id, len(a & b), len(a | b)))
    assert collect_sorted(
        find_jaccard_edges(documents(spark, texts), words, overlap)
    ) == sorted(expected)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, queries_sql.SIMILAR_DOCUMENT_GROUPS)
    assert_same_rows(
        queries.similar_document_groups(spark, sample_dir).toArrow(), expected
    )


def test_large_near_duplicate_cluster_needs_few_comparisons(spark):
    rng = Random(5)
    words = generate_text(rng, 200).split()
    positions = (rng.randrange(200) for _ in range(3000))
    texts = [
        " ".join([*words[:pos], f"own{n}", *words[pos:]])
        for n, pos in enumerate(positions)
    ]
    with mock.patch.object(
        jaccard_join, "_confirmed", wraps=jaccard_join._confirmed
    ) as verify_spy:
        actual = collect_by_id(
            find_jaccard_components(documents(spark, texts)), "component_id"
        )
    assert actual == [0] * 3000
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) < 3 * 3000


def test_prunes_most_pairs_just_below_threshold_before_verification(spark):
    rng = Random(6)
    words = generate_text(rng, 150).split()
    edit_positions = (rng.sample(range(150), 3) for _ in range(600))
    texts = [
        " ".join(
            f"own{n}" if pos in positions else word for pos, word in enumerate(words)
        )
        for n, positions in enumerate(edit_positions)
    ]
    with mock.patch.object(
        jaccard_join, "_confirmed", wraps=jaccard_join._confirmed
    ) as verify_spy:
        actual = collect_by_id(
            find_jaccard_components(documents(spark, texts)),
            "n_shingles",
            "component_id",
        )
    assert actual == [row[:2] for row in brute_force(texts, SimilaritySettings(5, 80))]
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) < 3 * 600


def test_size_boundary_increases_with_posting_list_length(spark):
    def compute_boundary(list_length):
        rows = [
            (size, size, list_length)
            for size in (10, 50, 900)
            for _ in range(size // 5 + 2)
        ]
        postings_df = table(spark, "set_no long, size long, length long", rows)
        return choose_size_boundary(postings_df, OverlapSettings())

    assert [compute_boundary(length) for length in (2, 40, 10**6)] == [0, 10, 50]


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (2, "c"),
        (3, "c"),
        (4, None),
        (None, "c"),
    ]
    components_df = find_jaccard_components(
        table(spark, "doc_id long, text string", rows)
    )
    connected_rows = [(doc_id, 1, 1) for doc_id in (1, 1, 2, 2, 3)]
    assert collect_sorted(components_df) == [
        (None, 1, None),
        *connected_rows,
        (4, 0, 4),
    ]


def test_empty_table_has_no_components(spark):
    assert find_jaccard_components(documents(spark, [])).collect() == []


def test_skew_aware_join_keeps_hot_key_rows_spread_across_partitions(
    spark, many_partitions
):
    skewed_df = spark.range(30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    counts_df = skewed_df.groupBy("key").count()
    joined_df = heavy_keys.skew_aware_join(skewed_df, counts_df, "key", "count")
    key_partitions = joined_df.selectExpr(
        "key", "spark_partition_id() AS task"
    ).collect()
    assert len(key_partitions) == 30_000
    assert len({row.task for row in key_partitions if row.key == 0}) == 6
