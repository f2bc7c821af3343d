"""Streaming queries that ingest, aggregate and score the transaction log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.labels import flag_is_set
from tillwatch.operators.ledger import assign_ingest_dates
from tillwatch.plans.ingestion import quarantine_undated
from tillwatch.plans.loads import Portion
from tillwatch.plans.master import append_transactions
from tillwatch.plans.scoring import score_log
from tillwatch.schemas import DATE, LONG, build_schema
from tillwatch.sources.inputs import with_source_file
from tillwatch.sources.table import Table
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.runner import start_stream


def start_ingest(
    warehouse: Warehouse, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each row of the transaction log file stream to the master table exactly once."""

    def ingest_batch(batch_df: DataFrame) -> None:
        quarantine_undated(warehouse, batch_df)
        append_transactions(warehouse, Portion.of(assign_ingest_dates(batch_df)))

    return start_stream(warehouse, "ingest", with_source_file(log), ingest_batch, every)


def start_scoring(
    warehouse: Warehouse, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Write one prediction for each scorable row of the transaction log file stream.

    Previously seen transactions are looked up in the master table, which avoids unbounded
    streaming state. Each micro-batch is scored by the model that is active when it runs.
    """
    log_df = with_source_file(log)
    return start_stream(
        warehouse,
        "scoring",
        log_df,
        lambda batch_df: score_log(warehouse, batch_df),
        every,
    )


def daily_counts(warehouse: Warehouse) -> Table:
    """Return the table that :func:`start_daily_counts` writes to."""
    schema = build_schema(ingest_date=DATE, record_count=LONG, fraud_rows=LONG)
    return Table(warehouse.spark, f"{warehouse.root}/daily_counts", schema)


def start_daily_counts(
    warehouse: Warehouse, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Publish record and fraud counts per UTC event date after each micro-batch.

    No watermark is set, so late rows are always counted. The state holds one row per day.
    """
    fraud_count = count_if(flag_is_set(col("isfraud")))
    counts_df = (
        assign_ingest_dates(log)
        .groupBy("ingest_date")
        .agg(count("*").alias("record_count"), fraud_count.alias("fraud_rows"))
    )
    overwrite_counts = daily_counts(warehouse).replace
    return start_stream(
        warehouse, "daily_counts", counts_df, overwrite_counts, every, "complete"
    )
