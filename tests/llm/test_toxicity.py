"""Tests for toxicity scoring against brute force and on held-out rows. All texts and insults are synthetic."""

import math
import zlib
from collections import Counter
from random import Random
from unittest import mock

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    write_corpus,
)
from tillwatch.llm import queries
from tillwatch.llm.block_max import BlockMaxIndex
from tillwatch.llm.calibration import fit_logistic, probability
from tillwatch.llm.toxicity import (
    STEM_LENGTH,
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

INSULTS = ["grobnik", "snarfle", "twerpo", "blorg"]
LABEL_SCHEMA = "doc_id long, toxic int"


def corpus(size):
    rng = Random(1)
    labels = [int(doc_id % 6 == 1) for doc_id in range(size)]
    texts = [
        " ".join([generate_text(rng, 60), *rng.choices(INSULTS, k=3 * y)])
        for y in labels
    ]
    return texts, labels


@pytest.fixture(scope="module")
def fitted(spark):
    """Return texts and a fitted model. The last third are near-duplicates of one toxic text."""
    texts, labels = corpus(400)
    texts, labels = (
        texts + [f"{texts[1]} copy{n}" for n in range(200)],
        labels + [1] * 200,
    )
    dirty_labels = [
        *enumerate(labels),
        (None, 1),
        (0, None),
        (2, 7),
        (1, 0),
        (10**6, 1),
    ]
    strict_settings = ToxicitySettings(least_g=30)
    return texts, fit_toxicity(
        documents(spark, texts),
        table(spark, LABEL_SCHEMA, dirty_labels),
        strict_settings,
    )


def test_index_search_matches_brute_force_and_skips_blocks():
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (3000, 40)) * (rng.random((3000, 40)) < 0.08)
    dense = dense[dense.any(axis=1)]
    dense = dense[np.lexsort(dense.T)]
    dense = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(vectors, 40, block_size=8)
    with mock.patch.object(index, "_score", wraps=index._score) as score_spy:
        for i in range(0, len(dense), 25):
            dot_products = (dense @ dense[i]).round(12)
            neighbors, cosines = index.search(vectors[i], 7)
            assert (
                neighbors.tolist()
                == np.argsort(-dot_products, kind="stable")[:7].tolist()
            )
            assert cosines == pytest.approx(dot_products[neighbors])
    blocks_read = sum(len(call.args[1]) for call in score_spy.call_args_list)
    assert blocks_read < 0.3 * (len(dense) / 25) * (len(dense) / 8)


def test_calibration_recovers_known_coefficients_and_stays_finite():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(20_000, 1))
    labels = rng.random(20_000) < probability(scores, np.array([2.0, -1.0]))
    assert fit_logistic(scores, labels) == pytest.approx([2, -1], abs=0.1)
    assert np.isfinite(fit_logistic(scores, scores[:, 0] > 0)).all()


def test_evidence_matches_exact_top_k_cosine_similarities(spark, fitted):
    texts, model = fitted

    def extract_terms(words):
        return [
            *words,
            *(f"{word[:STEM_LENGTH]}-" for word in words if len(word) > STEM_LENGTH),
        ]

    doc_freqs = Counter(
        term for text in texts for term in set(extract_terms(text.split()))
    )

    def build_tfidf_vector(words):
        weights = {
            term: math.sqrt(count)
            * (1 + math.log((1 + len(texts)) / (1 + doc_freqs[term])))
            for term, count in Counter(extract_terms(words)).items()
        }
        norm = math.hypot(*weights.values())
        return Counter({term: weight / norm for term, weight in weights.items()})

    examples = {
        tuple(sorted(word for word in text.split() if word in INSULTS))
        for text in texts
    }
    evidence_by_doc = collect_by_id(
        score_toxicity(documents(spark, texts[:60]), model), "evidence"
    )
    for text, evidence in list(zip(texts, evidence_by_doc))[1::6]:
        query = build_tfidf_vector(text.split())
        cosines = [
            sum(query[t] * w for t, w in build_tfidf_vector(example).items())
            for example in examples
        ]
        assert [hit.cosine for hit in evidence] == pytest.approx(
            sorted(cosines)[:-4:-1]
        )
        assert all(hit.doc_id % 6 == 1 and hit.toxic_share == 1 for hit in evidence)


def test_scores_are_independent_of_frequent_hash_limit(spark):
    texts, labels = corpus(120)
    docs_df, labels = documents(spark, texts), table(
        spark, LABEL_SCHEMA, enumerate(labels)
    )

    def compute_scores_and_cosines():
        scored = collect_by_id(
            score_toxicity(docs_df, fit_toxicity(docs_df, labels)), "score", "evidence"
        )
        return [
            x
            for score, evidence in scored
            for x in (score, *(hit.cosine for hit in evidence))
        ]

    expected = compute_scores_and_cosines()
    with mock.patch("tillwatch.llm.words.MAX_FREQUENT_HASHES", 200):
        assert len(expected) > len(
            texts
        ) and compute_scores_and_cosines() == pytest.approx(expected)


def test_indexes_every_toxic_term_in_large_vocabulary(spark):
    toxic_terms = [f"x{i}" for i in range(2500)]
    toxic_texts = [
        " ".join(Random(seed).sample(toxic_terms, len(toxic_terms)))
        for seed in range(6)
    ]
    texts = [*toxic_texts, *(generate_text(Random(seed), 20) for seed in range(30))]
    labels_df = table(
        spark, LABEL_SCHEMA, [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    )
    model = fit_toxicity(documents(spark, texts), labels_df)
    evidence = collect_by_id(
        score_toxicity(documents(spark, toxic_terms), model), "evidence"
    )
    assert sum(map(bool, evidence)) == len(toxic_terms)


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, fitted):
    texts, model = fitted
    filler = generate_text(Random(2), 100_000)
    text_without_insults = texts[1].rsplit(" ", 3)[0]
    cases = [
        *EDGE_CASE_TEXTS,
        text_without_insults,
        f"{filler} blorg",
        f"{filler} {'blorg twerpo ' * 4000}",
    ]
    docs_df = documents(spark, cases, "score", "record", "toxic")
    scored = collect_by_id(
        score_toxicity(docs_df, model), "score", "predicted", "record"
    )
    assert [row[1:] for row in scored] == [(0, "kept")] * (len(cases) - 1) + [
        (1, "kept")
    ]
    assert (
        len({row[0] for row in scored[: len(EDGE_CASE_TEXTS)]}) == 1
        and 0 < scored[0][0] < 0.05
    )
    non_toxic_rows = collect_by_id(drop_toxic(docs_df, model), "text", "score")
    assert non_toxic_rows == [(text, "kept") for text in cases[:-1]]


def test_classifies_held_out_rows_without_label_leakage(spark, tmp_path):
    texts, labels = corpus(400)
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(400)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            (doc_id, text, None, None, None) for doc_id, text in enumerate(texts)
        ],
        labels=[
            (doc_id, 1, label ^ held_out[doc_id]) for doc_id, label in enumerate(labels)
        ],
    )
    scored_df = queries.toxicity_scores(spark, data_dir)
    assert collect_by_id(scored_df, "held_out", "predicted") == list(
        zip(held_out, labels)
    )
    assert not any(
        held_out[hit.doc_id]
        for evidence in collect_by_id(scored_df, "evidence")
        for hit in evidence
    )


def test_duplicate_ids_train_on_min_text_and_score_every_row(spark):
    texts, labels = corpus(200)
    docs_df = documents(spark, texts).union(
        documents(spark, ["😀 harmless"] * len(texts))
    )
    model = fit_toxicity(docs_df, table(spark, LABEL_SCHEMA, enumerate(labels)))
    toxic_df = score_toxicity(docs_df, model).filter("predicted = 1")
    assert collect_by_id(toxic_df, "text") == [
        text for text, label in zip(texts, labels) if label
    ]


def test_empty_training_data_predicts_non_toxic(spark):
    model = fit_toxicity(documents(spark, []), table(spark, LABEL_SCHEMA, []))
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert collect_by_id(
        score_toxicity(documents(spark, ["blorg"]), model), "score"
    ) == [pytest.approx(1 / 3, abs=0.01)]
