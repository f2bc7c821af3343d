"""Close daily windows on the log stream, publish their counts once, and record late rows.

Days are watermarked event-time windows, so Spark keeps state only for open days. Because Spark
silently drops late rows, the raw rows are also routed around the aggregation, and those whose day
was closed by an earlier batch are recorded. Every row is accounted for in exactly one of three
places: the counts of a closed day, the counts of an open day, or the late rows table.

A watermark only advances, so a single row with an invalid far-future step would permanently close
every day. Rows too far ahead of processing time can optionally be excluded from the watermark and
written to a separate table.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    lit,
    unix_date,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tillwatch.bounded import create_local_df
from tillwatch.functions.dates import STEPS_PER_DAY, step_to_timestamp, utc_date
from tillwatch.functions.labels import flag_is_set
from tillwatch.operators.ledger import assign_ingest_dates
from tillwatch.operators.tallies import Tally
from tillwatch.schemas import DATE, INT, LONG, build_schema
from tillwatch.session import materialize, with_setting
from tillwatch.sources import files
from tillwatch.sources.table import Table
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.replay import replay_log
from tillwatch.streaming.runner import progress_folder, start_numbered_stream

DEFAULT_DELAY_HOURS = 6

DAY_COUNTS = build_schema(ingest_date=DATE, record_count=LONG, fraud_rows=LONG)
LATE_ROWS = build_schema(log_id=LONG, ingest_date=DATE, step=INT, isfraud=INT)

_STREAM_NAME = "closing"
_ROWS_PER_FILE = 5_000_000
# If disabled, Spark starts dropping a day's rows as late in the same batch that closes it.
_ALLOW_MULTIPLE_STATEFUL_OPERATORS_KEY = (
    "spark.sql.streaming.statefulOperator.allowMultiple"
)


def closed_days(warehouse: Warehouse) -> Table:
    """Return the table of final daily counts (zero for empty days) and their closing batch IDs."""
    schema = build_schema(DAY_COUNTS, batch_id=LONG)
    return Table(warehouse.spark, f"{warehouse.root}/closed_days", schema)


def late_rows(warehouse: Warehouse) -> Table:
    """Return the table of rows that arrived after their day closed, with their batch IDs."""
    schema = build_schema(LATE_ROWS, batch_id=LONG)
    return Table(warehouse.spark, f"{warehouse.root}/late_rows", schema)


def early_rows(warehouse: Warehouse) -> Table:
    """Return the table of rows with event times too far in the future, with their batch IDs."""
    schema = build_schema(LATE_ROWS, batch_id=LONG)
    return Table(warehouse.spark, f"{warehouse.root}/early_rows", schema)


def start_closing(
    warehouse: Warehouse,
    log: DataFrame,
    every: str | None = None,
    delay_hours: int = DEFAULT_DELAY_HOURS,
    lead_hours: int | None = None,
) -> StreamingQuery:
    """Start a query that closes each day once event time is at least ``delay_hours`` past its end.

    The day closes in the batch after the one that advances the watermark, which runs immediately
    if no data is pending. Rows with a null step belong to no day. A restart neither reopens days
    nor writes duplicates.

    If ``lead_hours`` is set, rows more than that far ahead of the batch timestamp are excluded from
    the watermark and the counts, and are written to :func:`early_rows`. Spark checkpoints the batch
    timestamp, so this check is deterministic across retries.
    """
    if warehouse.spark.conf.get(_ALLOW_MULTIPLE_STATEFUL_OPERATORS_KEY) != "true":
        raise ValueError(
            f"late rows can be accounted for only with {_ALLOW_MULTIPLE_STATEFUL_OPERATORS_KEY}"
        )
    events_df = assign_ingest_dates(log).select(
        *LATE_ROWS.names, _is_future_event(lead_hours).alias("is_early")
    )
    counts_df = _aggregate_daily_counts(events_df.filter(~col("is_early")), delay_hours)
    combined_df = counts_df.unionByName(events_df, allowMissingColumns=True)
    writer = _MicroBatchWriter(warehouse)
    # A query keeps its startup config and commits one state store per shuffle partition in every
    # batch. With partial aggregation before the shuffle, one partition holds the few open days.
    with with_setting(log.sparkSession, "spark.sql.shuffle.partitions", "1"):
        return start_numbered_stream(
            warehouse, _STREAM_NAME, combined_df, writer.publish, every
        )


def close_replayed_days(
    warehouse: Warehouse, log: DataFrame, delay_hours: int = DEFAULT_DELAY_HOURS
) -> None:
    """Replay a stored log as a stream and close its days. If interrupted, call again to resume."""
    start_query = partial(start_closing, warehouse, delay_hours=delay_hours)
    replay_log(
        log.select("log_id", "step", "isfraud"),
        f"{warehouse.root}/replayed_log",
        start_query,
    )


def read_open_day_counts(warehouse: Warehouse) -> DataFrame:
    """Read the running counts of open days from the query's latest checkpointed state."""
    spark = warehouse.spark
    checkpoint_dir = progress_folder(warehouse, _STREAM_NAME)
    if not files.list_matching(spark, checkpoint_dir, "commits/[0-9]*"):
        return create_local_df(spark, [], DAY_COUNTS)
    state_df = spark.read.format("statestore").load(checkpoint_dir)
    counts = (
        col("value")
        .cast("struct<record_count: long, fraud_rows: long>")
        .alias("counts")
    )
    ingest_date = utc_date(col("key.window.start")).alias("ingest_date")
    return state_df.select(ingest_date, counts).select("ingest_date", "counts.*")


def summarize_daily_counts(warehouse: Warehouse) -> DataFrame:
    """Return the ``closed`` flag and the on-time, late and total counts for each non-empty date.

    An interrupted batch may have closed a day that is still in the checkpointed state; the
    published counts take precedence.
    """
    closed_df = closed_days(warehouse).read().select(DAY_COUNTS.names)
    is_closed = unix_date("ingest_date") <= closed_df.agg(_last_closed()).scalar()
    late_df = (
        late_rows(warehouse)
        .read()
        .groupBy("ingest_date")
        .agg(count("*").alias("late_rows"), count_if(_is_fraud()).alias("late_frauds"))
    )
    counts_df = closed_df.union(
        read_open_day_counts(warehouse).filter(~is_closed)
    ).unionByName(late_df, True)
    sum_exprs = (zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns[1:])
    summary_df = counts_df.groupBy("ingest_date").agg(*sum_exprs)
    return summary_df.select(
        "ingest_date",
        is_closed.alias("closed"),
        *counts_df.columns[1:],
        (col("record_count") + col("late_rows")).alias("total_rows"),
        (col("fraud_rows") + col("late_frauds")).alias("total_frauds"),
    ).filter("total_rows > 0")


def _is_future_event(lead_hours: int | None) -> Column:
    if lead_hours is None:
        return lit(False)
    return step_to_timestamp(col("step")) > current_timestamp() + timedelta(
        hours=lead_hours
    )


def _aggregate_daily_counts(events_df: DataFrame, delay_hours: int) -> DataFrame:
    """Aggregate counts by day, emitting each window once when the watermark passes its end.

    Each row also generates an uncounted marker row in the latest window that it closes. That
    window is therefore emitted even when empty, which shows how far the watermark has advanced.
    """
    is_counted = col("is_counted")
    step = col("step").cast("long")
    event_step = when(is_counted, step).otherwise(step - STEPS_PER_DAY - delay_hours)
    return (
        events_df.withColumn("is_counted", explode(lit([True, False])))
        .withColumn("event_time", step_to_timestamp(event_step))
        .withWatermark("event_time", f"{delay_hours} hours")
        .groupBy(window("event_time", "1 day"))
        .agg(
            count_if(is_counted).alias("record_count"),
            F.sum((is_counted & _is_fraud()).cast("long")).alias("fraud_rows"),
        )
        .select(
            utc_date(col("window.start")).alias("ingest_date"),
            "record_count",
            "fraud_rows",
        )
    )


class _MicroBatchWriter:
    """Writes closed days, late rows and early rows. All state is recovered from those tables."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._tables = {
            "closed": closed_days(warehouse),
            "late": late_rows(warehouse),
            "early": early_rows(warehouse),
        }
        self._last_batch = {
            name: table.high_water_mark("batch_id")
            for name, table in self._tables.items()
        }
        self._last_closed: int | None = None

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently. A retry skips the tables it has already written to."""
        if self._last_closed is None:
            closed_df = self._tables["closed"].read().filter(col("batch_id") < batch_id)
            self._last_closed = closed_df.agg(_last_closed()).first()[0]
        is_aggregate = col("record_count").isNotNull()
        is_early = ~is_aggregate & col("is_early")
        is_late = (
            ~is_aggregate & ~is_early & (unix_date("ingest_date") <= self._last_closed)
        )
        predicates = {"early": is_early, "late": is_late, "closed": is_aggregate}
        count_exprs = {
            name: count_if(predicate) for name, predicate in predicates.items()
        }
        metrics = Tally(**count_exprs, rows=count("*"), last=_last_closed(is_aggregate))
        # Evaluating the batch updates the state store, so it must be evaluated exactly once.
        output_df = materialize(
            metrics.on(batch_df.filter(is_aggregate | is_late | is_early))
        )
        stats = metrics.values()
        for name, predicate in predicates.items():
            if stats[name] and self._last_batch[name] != batch_id:
                table_df = output_df.filter(predicate).coalesce(
                    stats["rows"] // _ROWS_PER_FILE + 1
                )
                self._tables[name].append(
                    table_df.withColumn("batch_id", lit(batch_id))
                )
        if stats["closed"]:
            self._last_closed = stats["last"]


def _last_closed(is_aggregate: Column | bool = True) -> Column:
    """Return an aggregate expression for the latest closed date, in days since the Unix epoch.

    Defaults to -1 because the watermark starts at the epoch, with all earlier days closed.
    """
    return coalesce(F.max(when(lit(is_aggregate), unix_date("ingest_date"))), lit(-1))


def _is_fraud() -> Column:
    return flag_is_set(col("isfraud"))
