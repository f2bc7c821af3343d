"""Analyst queries over stored predictions: dashboards, review queues, lookups and exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, when

from tillwatch.bounded import create_local_df
from tillwatch.operators import audit
from tillwatch.operators.ordering import number_rows, paginate_rows
from tillwatch.plans.auditing import (
    get_current_audit_lists,
    export_json,
    publish_dashboard,
    refresh,
)
from tillwatch.schemas import DETAIL_COLUMNS, LOG_COLUMNS, LONG, build_schema
from tillwatch.sources.inputs import read_input, with_source_file
from tillwatch.sources.warehouse import Warehouse

_IDS = ("id", "transaction_id")
_SCORE = ("predict_proba", "prediction_time")
_VERDICT = (*_IDS, "prediction", "actual_label", *_SCORE)
_BRIEF = ("type", "amount", "nameorig", "namedest")
_RISK = ("account_emptied", "large_amount", "risky_type", "source_flagged", "risk_band")


def audit_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join stored predictions to their transactions."""
    return audit.audit_view(
        read_input(spark, data_dir, "predictions"),
        read_input(spark, data_dir, "all_transactions"),
    )


def review_queue(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    """Return the top unreviewed fraud predictions by probability, with their risk indicators."""
    queue = audit.review_queue(audit_view(spark, data_dir), size)
    return queue.select(
        "queue_rank", "original_index", *_IDS, *_SCORE, *DETAIL_COLUMNS, *_RISK
    )


def audit_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review counts, confusion matrix and metrics for predictions with a transaction."""
    metrics = publish_dashboard(
        Warehouse.scratch(spark, data_dir, "predictions", "all_transactions")
    )
    count_columns = ("total_predictions", "labeled_count", "unlabeled_count")
    return metrics.select(
        *count_columns, *(name for name in metrics.columns if name not in count_columns)
    )


def audit_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every prediction with its transaction as JSON, then read back and return the rows."""
    return export_json(
        Warehouse.scratch(spark, data_dir, "predictions", "all_transactions")
    )


def predicted_fraud_list(
    spark: SparkSession, data_dir: str, label_filter: str = "all"
) -> DataFrame:
    """Return a formatted report of fraud predictions, newest first, with their review status."""
    report_df = audit.with_report_text(audit_view(spark, data_dir)).select(
        *_VERDICT, "type", "nameorig", "namedest", *audit.REPORT_TEXT_COLUMNS
    )
    return audit.list_class_predictions(report_df, True, label_filter).select(
        "display_index",
        *_IDS,
        "type",
        "nameorig",
        "namedest",
        *audit.REPORT_TEXT_COLUMNS,
    )


def pending_non_fraud_list(
    spark: SparkSession, data_dir: str, label_filter: str = "pending"
) -> DataFrame:
    """Return unreviewed non-fraud predictions, numbered newest first, for spot checks."""
    df = audit_view(spark, data_dir).select(*_VERDICT, *DETAIL_COLUMNS)
    numbered = audit.list_class_predictions(df, False, label_filter)
    return numbered.select("display_index", *_IDS, *_SCORE, *DETAIL_COLUMNS)


def false_cases(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    """Return the highest-confidence false positives and false negatives."""
    errors = audit.get_most_confident_errors(audit_view(spark, data_dir), size)
    return errors.select("error_kind", "case_rank", *_IDS, *_SCORE, *_BRIEF)


def top_unlabeled(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Return the unreviewed predictions of either class with the highest fraud probability."""
    cases = audit.get_most_suspicious(audit_view(spark, data_dir), size, "case_rank")
    return cases.select("case_rank", *_IDS, "prediction", *_SCORE, *_BRIEF)


def audit_pages(
    spark: SparkSession, data_dir: str, page: int = 3, page_size: int = 20
) -> DataFrame:
    """Return one page of each audit list, with the list's total row and page counts."""
    page_df = audit.paginate_lists(audit_view(spark, data_dir), page, page_size)
    return page_df.select("list_name", "row_no", "total", "pages", *_VERDICT, *_BRIEF)


def lookup_by_either_id(
    spark: SparkSession, data_dir: str, ids: Sequence[int] | None = None
) -> DataFrame:
    """Look up audit rows by prediction or transaction id; defaults to ids in ``label_updates``."""
    if ids is None:
        lookup_id = explode(array("prediction_id", "transaction_id")).alias("lookup_id")
        ids_df = read_input(spark, data_dir, "label_updates").select(lookup_id)
    else:
        ids_df = create_local_df(spark, zip(ids), build_schema(lookup_id=LONG))
    tables = (
        read_input(spark, data_dir, name)
        for name in ("predictions", "all_transactions")
    )
    results = audit.lookup_by_either_id(*tables, ids_df)
    return results.select("lookup_id", "matched_on", *_VERDICT, *_BRIEF)


def refresh_audit_lists(
    spark: SparkSession, data_dir: str, queue_size: int = 50
) -> DataFrame:
    """Merge label updates, score the latest date, and return the audit lists and review queue.

    ``source_id`` is the prediction id when ``origin`` is ``stored``, and the log id when ``new``.
    """
    warehouse = Warehouse.scratch(
        spark, data_dir, "predictions", "all_transactions", "model"
    )
    log = with_source_file(read_input(spark, data_dir, "transaction_log"))
    refresh(warehouse, read_input(spark, data_dir, "label_updates"), log)
    return get_current_audit_lists(warehouse, queue_size).select(
        when(col("is_new"), "new").otherwise("stored").alias("origin"),
        coalesce("log_id", "id").alias("source_id"),
        "prediction",
        "actual_label",
        "predict_proba",
        *_BRIEF,
        "display_index",
        "queue_rank",
    )


def reviewed_outcome_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag reviewed predictions as correct or incorrect and attach a redacted transaction struct."""
    return audit.build_outcome_feed(audit_view(spark, data_dir))


def reviewed_predictions(
    spark: SparkSession, data_dir: str, limit: int | None = None, offset: int = 0
) -> DataFrame:
    """Return reviewed predictions with full transactions, newest first, for offline analysis."""
    reviewed = audit.filter_by_label_status(audit_view(spark, data_dir), "labeled")
    df = reviewed.select(*_VERDICT, *LOG_COLUMNS)
    return paginate_rows(df, audit.RECENCY_COLUMNS, limit, offset).select(
        "row_no", *df.columns
    )


def misclassified_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions that differ from their review label, newest first, for error analysis."""
    df = audit.filter_misclassified(audit_view(spark, data_dir)).select(
        *_VERDICT, *LOG_COLUMNS
    )
    return number_rows(df, audit.newest_first()).select("row_no", *df.columns)


def risk_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based risk indicators and probability band of every scored transaction."""
    return audit.with_risk_indicators(audit_view(spark, data_dir)).select(*_IDS, *_RISK)


def prediction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review progress and accuracy, overall and per predicted class."""
    progress = audit.summarize_review_progress(
        read_input(spark, data_dir, "predictions")
    )
    return audit.with_transaction_total(
        progress, read_input(spark, data_dir, "all_transactions")
    )
