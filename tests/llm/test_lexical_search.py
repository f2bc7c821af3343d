"""Test ranked search against exhaustive document scoring on synthetic texts."""

import math
import re
from collections import Counter
from random import Random
from unittest import mock

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    generate_text,
    table,
)
from tests.support import assert_same_rows, collect_sorted
from tillwatch.llm import lexical_search, queries, queries_sql
from tillwatch.llm.lexical_search import SearchIndex, build_index, search
from tillwatch.llm.posting_blocks import MAX_IMPACT, TopKCollector, Shard, build_shard

ITEM_SCHEMA = "item_id long, text string"


def terms_of(text):
    return Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force(texts, items, top_k):
    vectors = {
        doc_id: terms for doc_id, terms in enumerate(map(terms_of, texts)) if terms
    }
    num_docs = len(vectors)
    total_length = sum(terms.total() for terms in vectors.values())
    doc_freqs = Counter(term for terms in vectors.values() for term in terms)

    def compute_score(query_terms, doc_terms):
        length_norm = 25 + 75 * doc_terms.total() * num_docs // total_length
        return sum(
            query_terms[term]
            * math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * doc_terms[term] // (1000 * doc_terms[term] + 8 * length_norm))
            for term in query_terms.keys() & doc_terms.keys()
        )

    rows = []
    for item_id, query_terms in enumerate(map(terms_of, items)):
        top_hits = sorted(
            (-compute_score(query_terms, terms), doc_id)
            for doc_id, terms in vectors.items()
        )[:top_k]
        rows += [
            (item_id, rank, doc_id, -s)
            for rank, (s, doc_id) in enumerate(top_hits, 1)
            if s
        ]
    return rows


@pytest.fixture(scope="module")
def corpus():
    rng = Random(2)
    duplicate_text = generate_text(rng, 30)
    texts = [f"all {generate_text(rng, rng.randrange(1, 200))}" for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        *[duplicate_text] * 300,
        "É a_b A1",
        "é a-b",
        generate_text(rng, 100_000),
    ]
    rng.shuffle(texts)
    items = [generate_text(rng, rng.randrange(1, 40)) for _ in range(30)]
    return texts, [
        *items,
        *EDGE_CASE_TEXTS,
        duplicate_text,
        "all ALL",
        "É",
        "b",
        "unheard",
        generate_text(rng, 3000),
    ]


def test_saved_index_matches_brute_force(spark, corpus, tmp_path):
    texts, items = corpus
    with mock.patch.object(lexical_search, "_SHARD_POSTINGS", 20_000):
        docs_df = documents(spark, texts, "terms", "length", "score")
        build_index(docs_df, str(tmp_path / "index"), block_size=4)
    index = SearchIndex.read(spark, str(tmp_path / "index"))
    queries_df = table(spark, ITEM_SCHEMA, enumerate(items)).selectExpr(
        "*", "1 AS weight", "2 AS doc_id"
    )
    assert collect_sorted(search(index, queries_df, 7)) == brute_force(texts, items, 7)


@pytest.mark.parametrize("most_terms", [2**20, 500])
def test_batched_queries_on_query_specific_index_match_brute_force(
    spark, corpus, most_terms
):
    texts, items = corpus
    queries_df = table(spark, ITEM_SCHEMA, enumerate(items))
    with mock.patch.object(lexical_search, "MAX_QUERY_TERMS", most_terms):
        hits_df = search(
            build_index(documents(spark, texts), only_for=queries_df), queries_df
        )
    assert collect_sorted(hits_df) == brute_force(texts, items, 10)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, queries_sql.RANKED_DOCUMENTS)
    assert_same_rows(queries.ranked_documents(spark, sample_dir).toArrow(), expected)


def test_block_pruning_skips_most_blocks_and_returns_exact_top_k():
    rng = np.random.default_rng(3)
    topics = rng.integers(10, size=2000)
    term_probs = np.where(np.arange(200) % 10 == topics[:, None], 0.6, 0.01)
    vectors = rng.integers(1, MAX_IMPACT + 1, term_probs.shape) * rng.binomial(
        1, term_probs
    )
    doc_ids, terms = np.nonzero(vectors)
    impacts = vectors[doc_ids, terms]
    shard = Shard(build_shard(np.arange(2000), np.bincount(doc_ids), terms, impacts, 8))
    for _ in range(50):
        query_terms = rng.choice(200, 12, replace=False)
        weights = rng.integers(1, 9000, 12)
        collector = TopKCollector(5)
        scores = vectors[:, query_terms] @ weights
        shard.search(shard.numbers(query_terms), weights, collector)
        assert (
            collector.doc_ids.tolist()
            == np.argsort(-scores, kind="stable")[:5].tolist()
        )
    assert shard.skipped_blocks > 2 * shard.read_blocks > 0


def test_handles_duplicate_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (None, "a b")]
    index = build_index(table(spark, "doc_id long, text string", rows))
    queries_df = table(spark, ITEM_SCHEMA, [(0, "a"), (0, "a"), (0, "b"), (None, "a")])
    expected = brute_force(["a", "a", "b"], ["a b"], 10)
    assert collect_sorted(search(index, queries_df)) == [
        (0, r, max(d, 1), s) for _, r, d, s in expected
    ]


@pytest.mark.parametrize(
    ("texts", "items"), [([], ["a"]), (["a"], []), ([None, "?"], ["a"])]
)
def test_empty_tables_return_no_hits(spark, texts, items):
    queries_df = table(spark, ITEM_SCHEMA, enumerate(items))
    assert (
        search(
            build_index(documents(spark, texts), only_for=queries_df), queries_df
        ).collect()
        == []
    )
