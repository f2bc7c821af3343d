"""Master table queries: extracts, merges, deletes and checks against the log and predictions."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tillwatch.operators import ledger, validation
from tillwatch.operators.ordering import paginate_rows, get_top_rows
from tillwatch.plans.master import delete_date, merge_log
from tillwatch.plans.screening import write_validation_result
from tillwatch.schemas import LOG_COLUMNS, PREDICTIONS, TRANSACTIONS
from tillwatch.sources.inputs import (
    input_path,
    read_input,
    read_source,
    with_source_file,
)
from tillwatch.sources.warehouse import Warehouse


def master_table_extract(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = datetime(2025, 10, 27, tzinfo=UTC),
    end: datetime | None = datetime(2025, 11, 20, tzinfo=UTC),
    *,
    limit: int | None = None,
    offset: int = 0,
    location: str | None = None,
    source_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Return the master rows created between two optional bounds, numbered newest first.

    ``location``, ``source_format`` and ``options`` specify an alternative source for the master
    table, such as a catalog or a database.
    """
    location = location or input_path(data_dir, "all_transactions")
    master_df = read_source(spark, TRANSACTIONS, location, source_format, **options)
    filtered_df = ledger.filter_created_between(master_df, start, end)
    page_df = paginate_rows(filtered_df, ledger.CREATION_ORDER, limit, offset)
    return page_df.select("row_no", *TRANSACTIONS.names)


def latest_transactions(
    spark: SparkSession, data_dir: str, size: int = 5000
) -> DataFrame:
    """Return the ``size`` most recently created rows of the master table."""
    master_df = read_input(spark, data_dir, "all_transactions")
    return get_top_rows(master_df, ledger.CREATION_ORDER, size).select(
        "row_no", *master_df.columns
    )


def resolve_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each dated log row's master transaction id and count its natural key matches."""
    dated_df = ledger.assign_ingest_dates(
        read_input(spark, data_dir, "transaction_log")
    )
    resolved_df = ledger.resolve_ids(
        dated_df, read_input(spark, data_dir, "all_transactions")
    )
    return resolved_df.select("log_id", "ingest_date", "transaction_id", "match_count")


def merge_missing_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the master table with missing log transactions deduplicated and inserted.

    ``origin`` is ``stored`` or ``added``, and ``source_id`` is the row's id in its source table.
    """
    warehouse = Warehouse.scratch(spark, data_dir, "all_transactions")
    merge_log(
        warehouse, with_source_file(read_input(spark, data_dir, "transaction_log"))
    )
    return warehouse.transactions.read().select(
        coalesce("origin", lit("stored")).alias("origin"),
        coalesce("log_id", "id").alias("source_id"),
        "id",
        *LOG_COLUMNS,
        "ingest_date",
    )


def master_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject log rows that violate strict master table constraints and return the violations."""
    result = validation.validate_for_master(
        read_input(spark, data_dir, "transaction_log")
    )
    rejected_df = write_validation_result(
        Warehouse.scratch(spark), "master_load", result
    ).rejected
    return validation.find_constraint_violations(rejected_df)


def prediction_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions with no matching transaction or a probability outside [0, 1]."""
    return validation.find_prediction_violations(
        read_input(spark, data_dir, "predictions"),
        read_input(spark, data_dir, "all_transactions"),
    )


def delete_transactions_cascade(
    spark: SparkSession, data_dir: str, ingest_date: date = date(2025, 11, 1)
) -> DataFrame:
    """Cascade-delete one ingest date from copies of both tables; return remaining predictions."""
    warehouse = Warehouse.scratch(spark, data_dir, "all_transactions", "predictions")
    delete_date(warehouse, ingest_date)
    return warehouse.predictions.read().select(PREDICTIONS.names)


def daily_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged, stored and scored row counts per date to detect incomplete loads."""
    table_names = ("transaction_log", "all_transactions", "predictions")
    return ledger.reconcile_dates(
        *(read_input(spark, data_dir, name) for name in table_names)
    )
