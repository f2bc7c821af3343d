"""Ingestion queries that load raw data into daily partitions, snapshots and the master table."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.ledger import assign_ingest_dates
from tillwatch.operators.raw_log import parse_log_lines
from tillwatch.plans import ingestion
from tillwatch.schemas import LOG_COLUMNS, TRANSACTIONS
from tillwatch.session import run_concurrently, scratch_folder
from tillwatch.sources.inputs import read_input
from tillwatch.sources.snapshots import SnapshotStore
from tillwatch.sources.warehouse import Warehouse


def partition_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid lines of the raw CSV log partitioned by day, and return that dataset."""
    warehouse = Warehouse.scratch(spark)
    ingestion.partition_log_files(warehouse, read_input(spark, data_dir, "log_lines"))
    return warehouse.log.read().drop("log_id")


def log_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return raw lines that fail schema validation, with location and reason."""
    rejected_df = parse_log_lines(read_input(spark, data_dir, "log_lines")).rejected
    return ingestion.quarantine_lines(Warehouse.scratch(spark), rejected_df)


def ingest_daily_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot every date of the log and load it into a new master table; return that table."""
    warehouse = Warehouse.scratch(spark)
    ingestion.ingest_slices(warehouse, read_input(spark, data_dir, "transaction_log"))
    return warehouse.transactions.read().select("log_id", *TRANSACTIONS.names)


def read_day_slice(
    spark: SparkSession, data_dir: str, day: int = 8, csv_log: str | None = None
) -> DataFrame:
    """Partition the log and read only the partition for ``day``.

    If the partition is missing, filter the CSV files at ``csv_log``, if given, by step range.
    """
    warehouse = Warehouse.scratch(spark)
    ingestion.partition_log(warehouse, read_input(spark, data_dir, "transaction_log"))
    return ingestion.load_day(warehouse, day, csv_log)


def read_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the latest snapshots from a Parquet-and-CSV store and a CSV-only one."""
    dated_df = assign_ingest_dates(read_input(spark, data_dir, "transaction_log"))
    dual_format_store = SnapshotStore(spark, scratch_folder(spark))
    csv_store = SnapshotStore(spark, scratch_folder(spark))
    run_concurrently(
        spark,
        lambda: dual_format_store.write(dated_df),
        lambda: csv_store.write(dated_df, ["csv"]),
    )
    latest_df = dual_format_store.read_latest().unionByName(csv_store.read_latest())
    return latest_df.select("file_format", "log_id", "ingest_date", *LOG_COLUMNS)
