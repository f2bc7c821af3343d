"""Tests for the corpus pipeline and remaining queries. Texts, insults and credentials are fake."""

from hashlib import sha256
from random import Random

import pytest

import corpus_pipeline
from tests.llm.support import collect_by_id, generate_text, write_corpus
from tests.support import collect_sorted
from tillwatch.llm import queries
from tillwatch.llm.tables import read_corpus, stored

TOXIC_DOC_IDS = set(range(1, 120, 6))


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = Random(15)
    texts = [
        generate_text(rng, 80) + " blorg twerpo" * 2 * (doc_id in TOXIC_DOC_IDS)
        for doc_id in range(120)
    ]
    benchmark_text = generate_text(rng, 30)
    texts += [
        texts[0],
        f"{texts[2]} more",
        f"{generate_text(rng, 50)} {benchmark_text}",
        texts[1][9:],
    ]
    texts += [
        "Use token = 'abcd1234efgh'. MIT License. a@b.org",
        None,
        "",
        generate_text(rng, 20_000),
    ]
    rows = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in enumerate(texts)
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[*rows, rows[4]],
        labels=[(doc_id, 1, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(100)],
        benchmark=[(1, benchmark_text)],
        pages=[(1, None, "<main>é &lt;</main>"), (2, "https://example.org", None)],
    )


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    docs_df = read_corpus(spark, corpus_dir, "documents").selectExpr(
        "*", "1 AS kept", "2 AS leaks"
    )
    input_dtypes, ids_before, removed_ids = (
        docs_df.dtypes,
        set(collect_sorted(docs_df, "doc_id")),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, corpus_dir))
        ids_after = collect_sorted(docs_df, "doc_id")
        removed_ids.append({doc_id for (doc_id,) in ids_before.difference(ids_after)})
        ids_before = set(ids_after)
        assert docs_df.dtypes == input_dtypes
    assert removed_ids == [TOXIC_DOC_IDS | {123}, {120, 121}, {122}, set()]
    assert len(ids_after) == len(ids_before)
    redacted_text = "Use token = '[SECRET]'. MIT License. a@b.org"
    edge_case_rows = collect_by_id(
        docs_df.filter("doc_id BETWEEN 124 AND 126"), "text", "n_chars"
    )
    assert edge_case_rows == [(redacted_text, len(redacted_text)), (None, 0), ("", 0)]

    tokens_df = corpus_pipeline.tokenize(spark, docs_df, corpus_dir).filter(
        "doc_id IN (0, 125, 126)"
    )
    digests_df = queries.token_digests(spark, corpus_dir).filter(
        "doc_id IN (0, 125, 126)"
    )
    assert collect_by_id(digests_df, "n_tokens", "ids_sha256", "decoded_sha256") == [
        (
            len(token_bytes) // 4,
            sha256(token_bytes).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )
        for token_bytes, decoded in collect_by_id(tokens_df, "tokens", "decoded")
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    empty_corpus_dir = write_corpus(
        spark, tmp_path, documents=[], labels=[], benchmark=[]
    )
    assert (
        corpus_pipeline.run(spark, empty_corpus_dir)
        .select("doc_id", "tokens")
        .collect()
        == []
    )


def test_queries_return_one_result_per_input_row(spark, corpus_dir):
    leaks_df = queries.benchmark_leaks(spark, corpus_dir)
    assert collect_sorted(leaks_df.filter("contaminated"), "doc_id", "n_items") == [
        (122, 1)
    ]
    licences_df = queries.licence_findings(spark, corpus_dir)
    assert collect_sorted(
        licences_df.filter("size(licences) > 0"), "doc_id", "licences"
    ) == [(124, ["MIT"])]
    pii_findings = collect_by_id(
        queries.personal_data_findings(spark, corpus_dir), "n_email", "base_sha256"
    )
    assert len(pii_findings) == leaks_df.count() == licences_df.count() == 129
    assert set(pii_findings) == {
        (0, sha256().hexdigest()),
        (1, sha256(b"email:41:48").hexdigest()),
    }
    pages = collect_sorted(queries.page_texts(spark, corpus_dir))
    assert pages == [(1, None, "é <", 3), (2, "https://example.org", "", 0)]
