"""Training corpus pipeline: filter, deduplicate, decontaminate, redact secrets and tokenize.

Each stage takes a session, the previous stage's output, and the corpus directory. All but the last
preserve their input columns, regardless of name, and no stage truncates long texts. Null and empty
texts pass through every stage and produce no tokens; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tillwatch.llm.bpe import Vocabulary, round_trip
from tillwatch.llm.decontamination import drop_contaminated
from tillwatch.llm.near_duplicates import drop_near_duplicates
from tillwatch.llm.queries import training_labels
from tillwatch.llm.secret_scan import redact_secrets
from tillwatch.llm.tables import read_corpus, stored
from tillwatch.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a nearest-neighbour vote over labelled examples.

    Identical texts get the same label. Each text is scored as a whole, so a few toxic terms have
    little effect on a long one. Extra columns pass through, even if named like a score column.
    """
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one lowest-id row per cluster.

    Candidate pairs are verified on their full shingle sets, regardless of length. Rows with no
    words or a null id are kept, and extra columns of any name pass through.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or approximate match of a benchmark passage.

    Matches are detected at any position in a long text. Short items count when quoted in full,
    unless they are too short to indicate contamination. Duplicate rows get the same result, and
    extra columns of any name pass through.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for non-null texts.

    All rows, including duplicates, are kept and scanned in full. Other columns pass through.
    """
    n_chars = coalesce(length("text").cast("long"), "n_chars")
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as packed token ids, and decode them to show what a model will read.

    Returns one row per input row, without truncation. Of the input columns, only ``doc_id``,
    ``lang`` and ``source`` are retained.
    """
    texts_df = docs.select("doc_id", "lang", "source", "text")
    # Earlier stages have filled the executor heaps, so limit the cache at the cost of speed.
    return round_trip(texts_df, Vocabulary(), memo_size=80_000).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing each result to the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
