"""Tests for near-duplicate grouping against an all-pairs comparison, using synthetic texts."""

import re
from itertools import combinations
from random import Random
from unittest import mock

import duckdb
import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
)
from tests.support import assert_same_rows, collect_sorted
from tillwatch.llm import near_duplicates, queries, queries_sql
from tillwatch.llm.banding import Banding
from tillwatch.llm.components import merge_components
from tillwatch.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillwatch.llm.words import HashLists

EDGE_SCHEMA = "left long, right long"
RESULT_COLUMNS = ("n_shingles", "component_id", "kept")


def brute_force(texts, settings):
    def extract_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(words) - settings.shingle_words + 1, 1) if words else 0)
        return {
            tuple(words[start : start + settings.shingle_words]) for start in starts
        }

    shingles, component_ids = list(map(extract_shingles, texts)), list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= settings.percent * len(shingles[a] | shingles[b]):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [min_id if cid == max_id else cid for cid in component_ids]
    return [
        (len(shingles[i]), component_ids[i], component_ids[i] == i)
        for i in range(len(texts))
    ]


def edited(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["uno", "dos", "tres"])
    return " ".join(words)


def test_groups_match_brute_force(spark, many_partitions):
    rng = Random(3)
    unique_words = [f"w{i}" for i in range(400)]
    base_text = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 80)
    long_text = generate_text(rng, 50_000)
    texts = [
        *(edited(rng, base_text, rng.randrange(7)) for _ in range(150)),
        *(
            f"{shared_prefix} {generate_text(rng, rng.randrange(3, 40))}"
            for _ in range(60)
        ),
        *(" ".join(unique_words[start : start + 60]) for start in range(100, 300, 4)),
        *(" ".join(unique_words[:length]) for length in (22, 19, 16)),
        *(
            *EDGE_CASE_TEXTS,
            "A b",
            "a\vB",
            "a b \0",
            "É x",
            "é x",
            "a\xa0b",
            long_text,
            f"{long_text} end",
        ),
    ]
    rng.shuffle(texts)
    settings = SimilaritySettings(3, 85)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts, "kept", "left", "size"), settings
    )
    assert collect_by_id(groups_df, *RESULT_COLUMNS) == brute_force(texts, settings)


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(queries_sql.NEAR_DUPLICATES).to_arrow_table()
    assert_same_rows(queries.near_duplicates(spark, sample_dir).toArrow(), expected)


def test_finds_duplicates_when_bucket_representative_has_no_match(spark):
    rng = Random(4)
    base_texts = [generate_text(rng, rng.randrange(20, 90)) for _ in range(8)]
    texts = [
        "the leader",
        *(edited(rng, rng.choice(base_texts), i % 3) for i in range(120)),
    ]
    single_bucket_df = table(
        spark, EDGE_SCHEMA, [(doc_id, 0) for doc_id in range(1, len(texts))]
    )
    with (
        mock.patch.object(
            near_duplicates, "bucket_links", return_value=single_bucket_df
        ),
        mock.patch.object(near_duplicates, "_HOLDERS_PER_LANE", 3),
    ):
        groups = collect_by_id(
            find_near_duplicate_groups(documents(spark, texts)), *RESULT_COLUMNS
        )
    assert groups == brute_force(texts, SimilaritySettings())


def test_keeps_one_row_per_group_with_duplicate_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (2, "c"),
        (3, "c"),
        (4, None),
        (4, None),
    ]
    rows += [(5, ""), (None, "a b"), (None, "a b")]
    df = table(spark, "doc_id long, text string", rows).selectExpr(
        "*", "1 AS row", "2 AS count"
    )
    expected = [(None, "a b"), (None, "a b"), (1, "a b"), (4, None), (5, "")]
    assert collect_sorted(drop_near_duplicates(df)) == [
        (*row, 1, 2) for row in expected
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_banding_false_negative_rate_matches_estimate():
    shingles = np.random.default_rng(5).integers(
        2**64, size=(4000, 100), dtype=np.uint64
    )
    banding = Banding(collections=5)
    offsets = np.arange(4001) * 90
    left_keys, right_keys = (
        banding.table_keys(banding.half_keys(HashLists(subset.ravel(), offsets)))
        for subset in (shingles[:, :90], shingles[:, 10:])
    )
    assert left_keys.shape == (4000, banding.tables)
    assert (left_keys != right_keys).all(axis=1).mean() == pytest.approx(
        banding.miss_rate(0.8), abs=0.02
    )
    assert Banding.for_similarity(0.85, 1e-5) == Banding(collections=16, rows=3)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = Random(6).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 800),
    ]
    component_by_node = dict(
        collect_sorted(merge_components(table(spark, EDGE_SCHEMA, edges)))
    )
    assert component_by_node == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(501, 700), 999], 500
    )
