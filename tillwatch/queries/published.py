"""Publish the stored tables to the catalog and query them.

Each call creates its own database, named after its warehouse directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from tillwatch.operators.ordering import get_top_rows
from tillwatch.plans.publishing import (
    AuditTables,
    backfill,
    choose_bucket_count,
    remove_duplicates,
)
from tillwatch.sources import files
from tillwatch.sources.inputs import input_path, read_input
from tillwatch.sources.warehouse import Warehouse

_WITH_LATEST_PREDICTION = """
SELECT t.id, ingest_date, type, amount, nameorig, namedest,
    coalesce(prediction_count, 0) AS prediction_count, latest.id AS prediction_id,
    latest.prediction, latest.actual_label, latest.predict_proba
FROM IDENTIFIER(:transactions) t LEFT JOIN (
    SELECT transaction_id, count(*) AS prediction_count,
        max(struct(prediction_time, id, prediction, actual_label, predict_proba)) AS latest
    FROM IDENTIFIER(:predictions) GROUP BY transaction_id
) ON transaction_id = t.id"""


def publish_audit_tables(
    spark: SparkSession,
    data_dir: str,
    replaced: date = date(2025, 11, 1),
    dropped: date = date(2025, 10, 23),
) -> DataFrame:
    """Backfill both audit tables, deduplicate one date, drop another, and query with Spark SQL.

    Returns each remaining transaction with its prediction count and latest prediction.
    """
    tables = _create_audit_tables(spark, data_dir)
    backfill(tables, *_read_audit_inputs(spark, data_dir))
    remove_duplicates(tables, replaced)
    tables.drop_date(dropped)
    table_names = {
        "transactions": tables.transactions.name,
        "predictions": tables.predictions.name,
    }
    return spark.sql(_WITH_LATEST_PREDICTION, table_names)


def published_audit_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction with its transaction, using a bucketed join of the catalog tables."""
    tables = _create_audit_tables(spark, data_dir)
    tables.append(*_read_audit_inputs(spark, data_dir))
    return tables.audit_view()


def lookup_latest_requests(
    spark: SparkSession, data_dir: str, size: int = 20
) -> DataFrame:
    """Look up the audit rows referenced by the latest label requests, using file pruning."""
    tables = _create_audit_tables(spark, data_dir)
    tables.append(*_read_audit_inputs(spark, data_dir))
    latest_requests = get_top_rows(
        read_input(spark, data_dir, "label_updates"), ["update_id"], size
    )
    lookup_id = explode(array("prediction_id", "transaction_id")).alias("lookup_id")
    return tables.look_up(latest_requests.select(lookup_id))


def _read_audit_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_input(spark, data_dir, name)
        for name in ("all_transactions", "predictions")
    ]


def _create_audit_tables(spark: SparkSession, data_dir: str) -> AuditTables:
    warehouse = Warehouse.scratch(spark)
    input_bytes = files.size_in_bytes(spark, input_path(data_dir, "all_transactions"))
    database = warehouse.root.rpartition("/")[2].replace("-", "_")
    num_buckets = choose_bucket_count(
        input_bytes, spark.sparkContext.defaultParallelism
    )
    return AuditTables(warehouse, database, num_buckets)
