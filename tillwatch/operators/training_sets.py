"""Select and label training examples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lit, when

from tillwatch.functions.dates import step_to_date
from tillwatch.functions.text import is_unknown_type
from tillwatch.operators.audit import RECENCY_COLUMNS, audit_view
from tillwatch.operators.ordering import get_top_rows
from tillwatch.schemas import MONEY_COLUMNS

MODEL_INPUTS = ("type", *MONEY_COLUMNS)


def with_feedback_label(audit_df: DataFrame) -> DataFrame:
    """Replace ``isfraud`` in an audit view with the reviewed label, falling back to the prediction.

    ``label_source`` records the origin: ``update``, ``review`` or ``model``. The transaction's
    ground-truth label is never used, since it is not available at serving time.
    """
    source = when(col("actual_label").isNull(), "model")
    if "last_update_id" in audit_df.columns:
        source = source.when(col("last_update_id").isNotNull(), "update")
    return audit_df.withColumns(
        {
            "isfraud": _feedback_label().cast("int"),
            "label_source": source.otherwise("review"),
        }
    )


def select_frauds_first(audit_df: DataFrame, max_rows: int) -> DataFrame:
    """Select up to ``max_rows`` rows: the latest predicted frauds, then the latest other rows."""
    return get_top_rows(audit_df, ["prediction", *RECENCY_COLUMNS], max_rows)


def build_feedback_examples(
    predictions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Build one example per prediction with a transaction, using the reviewed label if present."""
    return _to_examples(audit_view(predictions, transactions), _feedback_label())


def build_pseudo_labeled_examples(scored_df: DataFrame) -> DataFrame:
    """Build one example per scored transaction, labeled with its prediction pending review."""
    return _to_examples(scored_df, col("prediction"))


def build_master_examples(transactions: DataFrame) -> DataFrame:
    """Build one example per master table row that has a ground-truth label."""
    return _to_examples(transactions.filter(col("isfraud").isNotNull()), col("isfraud"))


def build_log_examples(log: DataFrame) -> DataFrame:
    """Build one example per log row that has a ground-truth label."""
    labeled_df = log.filter(col("isfraud").isNotNull()).withColumnRenamed(
        "log_id", "id"
    )
    dated_df = labeled_df.withColumn("ingest_date", step_to_date(col("step")))
    return _to_examples(dated_df, col("isfraud") != 0)


def filter_usable_examples(examples: DataFrame) -> DataFrame:
    """Drop examples with an unknown transaction type, whose features cannot be computed."""
    return examples.filter(~is_unknown_type(col("type")))


def summarize_examples(examples: DataFrame) -> DataFrame:
    """Return one row with total and per-class counts, and the latest date as ``training_date``."""
    return examples.agg(
        count("*").alias("labeled_rows"),
        count_if("label").alias("fraud_rows"),
        count_if(~col("label")).alias("legitimate_rows"),
        F.max("ingest_date").alias("training_date"),
    )


def compare_sources(predictions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Summarize both training sources, marking the first non-empty one as ``chosen``."""
    feedback_summary = summarize_examples(
        build_feedback_examples(predictions, transactions)
    )
    master_summary = summarize_examples(build_master_examples(transactions))
    sources = feedback_summary.withColumn("source", lit("predictions")).unionByName(
        master_summary.withColumn("source", lit("master"))
    )
    row_count, fraud_count, legitimate_count = map(
        col, ("labeled_rows", "fraud_rows", "legitimate_rows")
    )
    preferred_row_count = lag(row_count, default=0).over(
        Window.orderBy(col("source") == "master")
    )
    return sources.select(
        "source",
        row_count,
        fraud_count,
        legitimate_count,
        ((fraud_count > 0).cast("int") + (legitimate_count > 0).cast("int")).alias(
            "class_count"
        ),
        col("training_date").cast("string"),
        ((row_count > 0) & (preferred_row_count == 0)).alias("chosen"),
    )


def _feedback_label() -> Column:
    return coalesce("actual_label", "prediction")


def _to_examples(df: DataFrame, label: Column) -> DataFrame:
    return df.select("id", *MODEL_INPUTS, "ingest_date", label.alias("label"))
