"""Predefined queries that each apply one operator to a full table in a corpus directory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, coalesce, col, crc32, lit, sha2, size

from tillwatch.llm import secret_scan
from tillwatch.llm.bpe import Vocabulary, round_trip
from tillwatch.llm.decontamination import find_leaks, leaks_of_kinds
from tillwatch.llm.fingerprints import fit_lexicon
from tillwatch.llm.html_text import extract_main_text
from tillwatch.llm.jaccard_join import find_jaccard_components
from tillwatch.llm.lexical_search import build_index, search
from tillwatch.llm.licences import scan_licences
from tillwatch.llm.manifest import (
    build_manifest,
    compute_root_from_proof,
    proof_digest,
    row_digest,
)
from tillwatch.llm.near_duplicates import SimilaritySettings, find_near_duplicate_groups
from tillwatch.llm.pii import find_personal_data, fit_span_model
from tillwatch.llm.pii_candidates import BASE_GENERATORS, is_base
from tillwatch.llm.pii_examples import generate_synthetic_examples
from tillwatch.llm.quotations import format_chats, link_replies
from tillwatch.llm.spans import count_spans_of_kind, format_spans
from tillwatch.llm.tables import read_corpus
from tillwatch.llm.toxicity import fit_toxicity, score_toxicity
from tillwatch.llm.variants import compare_with_edits

MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split reserved for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels for training, excluding the holdout split."""
    return read_corpus(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the labelled examples that support it."""
    documents = read_corpus(spark, data_dir, "documents")
    model = fit_toxicity(documents, training_labels(spark, data_dir))
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "evidence"
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, restrictiveness category and matching sentences."""
    scanned = scan_licences(read_corpus(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licences", "licence_category", "licence_sentences")


def edited_fingerprints(
    spark: SparkSession, data_dir: str, edit: Callable[[Column, Column], Column]
) -> DataFrame:
    """Fingerprint each document and measure overlap with its edited copy and the next document."""
    documents = read_corpus(spark, data_dir, "documents")
    return compare_with_edits(documents, fit_lexicon(documents), edit)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of base findings, plus the spans of all findings."""
    scanned = secret_scan.find_secrets(read_corpus(spark, data_dir, "documents"))
    base_findings = F.filter(
        "secrets", lambda finding: finding["kind"].isin(*secret_scan.BASE_KINDS)
    )
    return scanned.select(
        "doc_id",
        *(count_spans_of_kind(base_findings, kind) for kind in secret_scan.BASE_KINDS),
        sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity on three-word shingles."""
    documents = read_corpus(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        documents, SimilaritySettings(shingle_words=3, percent=85)
    )


def threaded_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert messages that quote each other into chats in reply order, with quotes removed."""
    return format_chats(link_replies(read_corpus(spark, data_dir, "conversations")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, leaked item count and leak locations."""
    documents = read_corpus(spark, data_dir, "documents")
    return find_leaks(documents, read_corpus(spark, data_dir, "benchmark")).select(
        "doc_id",
        (size(leaks_of_kinds("leaks")) > 0).alias("contaminated"),
        size(array_distinct(leaks_of_kinds("leaks")["item_id"]))
        .cast("long")
        .alias("n_items"),
        "leaks",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return round_trip(
        read_corpus(spark, data_dir, "documents"), Vocabulary(vocabulary)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("tokens", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of base spans, plus all PII spans."""
    documents = read_corpus(spark, data_dir, "documents")
    scanned = find_personal_data(
        documents, fit_span_model(generate_synthetic_examples(documents))
    )
    base_spans = F.filter("personal_data", is_base)
    return scanned.select(
        "doc_id",
        *(count_spans_of_kind(base_spans, kind) for kind in BASE_GENERATORS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    items = read_corpus(spark, data_dir, "benchmark")
    return search(
        build_index(read_corpus(spark, data_dir, "documents"), only_for=items), items
    )


def manifest_proofs(
    spark: SparkSession, data_dir: str, **overrides: Column
) -> DataFrame:
    """Build a manifest partitioned by language and verify each document's Merkle proof.

    ``overrides`` maps field names to values to verify in place of the committed ones.
    """
    digest_to_verify = row_digest(
        *(overrides.get(name, name) for name in MANIFEST_FIELDS)
    )
    documents = read_corpus(spark, data_dir, "documents").withColumn(
        "checked", digest_to_verify
    )
    manifest = build_manifest(
        documents, MANIFEST_FIELDS, "doc_id", "lang", carried=["checked"]
    )
    return (
        manifest.prove()
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            proof_digest("proof").alias("proof_sha256"),
            compute_root_from_proof("checked", "proof").alias("folded_root"),
        )
        .withColumn("verified", col("folded_root") == col("root"))
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by exact Jaccard similarity of at least 80% on five-word shingles."""
    return find_jaccard_components(read_corpus(spark, data_dir, "documents"))
