"""Maintain a drift result for each date in the log stream, recomputing it when late rows arrive."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, when
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tillwatch.bounded import MAX_DATES, collect_bounded
from tillwatch.operators.drift import DEFAULT_RULES, DriftRules
from tillwatch.operators.drift_measures import value_counts
from tillwatch.operators.ledger import assign_ingest_dates
from tillwatch.operators.monitoring import (
    MONITORED_COLUMNS,
    PlannedCheck,
    dates_of,
    plan_history,
)
from tillwatch.plans.loads import Portion
from tillwatch.plans.monitoring import get_required_dates, record_checks
from tillwatch.schemas import DATE, LONG, build_schema
from tillwatch.sources.snapshots import SNAPSHOT_ROWS
from tillwatch.sources.table import Table
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.runner import start_stream

_VALUE_COUNTS = build_schema(
    StructType([SNAPSHOT_ROWS[name] for name in MONITORED_COLUMNS]),
    repeats=LONG,
    first_log_id=LONG,
    ingest_date=DATE,
)


def start_monitoring(
    warehouse: Warehouse,
    log: DataFrame,
    every: str | None = None,
    rules: DriftRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a query that updates the drift history and ``drift_alerts`` report from the log."""
    process_batch = partial(revise_verdicts, warehouse, rules=rules)
    return start_stream(warehouse, "drift", log, process_batch, every)


def revise_verdicts(
    warehouse: Warehouse, batch: DataFrame, rules: DriftRules = DEFAULT_RULES
) -> None:
    """Process a micro-batch and recompute only the drift results it may have affected.

    Exact tests need every value from both dates, which is too much for a state store. Each batch
    instead appends its value counts to a date-partitioned table, so raw rows are never reread.
    Checks whose dates received new rows, or whose reference changed, are recomputed together.
    """
    counts_table = Table(
        warehouse.spark, f"{warehouse.root}/value_counts", _VALUE_COUNTS, "ingest_date"
    )
    incoming = Portion.of(assign_ingest_dates(batch))
    if not incoming.dates:
        return
    # The minimum log ID identifies a batch, so a replayed batch is not double-counted.
    if (
        counts_table.read(incoming.dates[:1])
        .filter(col("first_log_id") == incoming.first_log_id)
        .isEmpty()
    ):
        counts_df = value_counts(
            incoming.rows, MONITORED_COLUMNS, sum(incoming.rows_per_date.values())
        )
        counts_table.append(
            counts_df.withColumn("first_log_id", lit(incoming.first_log_id))
        )

    history_table = warehouse.drift_history
    checks_df = history_table.read().select(*PlannedCheck._fields)
    existing_checks = {
        PlannedCheck(*row) for row in collect_bounded(checks_df, MAX_DATES, "verdicts")
    }
    dates = sorted(map(date.fromisoformat, counts_table.partition_folders()))
    updated_dates = set(incoming.dates)
    stale_checks = [
        check
        for check in plan_history(dates, warehouse.models.runs.read())
        if check not in existing_checks
        or updated_dates & {check.ingest_date, check.reference_date}
    ]
    record_checks(
        warehouse,
        counts_table.read(get_required_dates(stale_checks)),
        stale_checks,
        rules,
    )
    _update_alerts(warehouse)


def _update_alerts(warehouse: Warehouse) -> None:
    """Keep one open alert per critical date, and set ``resolved_at`` when no longer critical."""
    table = warehouse.report("drift_alerts")
    now = current_timestamp()
    critical_df = warehouse.drift_history.read().filter("critical")
    alerts_df = critical_df.withColumns(
        {"raised_at": now, "resolved_at": lit(None).cast("timestamp")}
    )
    if table.is_written():
        existing_df = table.read()
        is_open = col("resolved_at").isNull()
        should_resolve = is_open & ~col("ingest_date").isin(dates_of(critical_df))
        resolved_at = when(should_resolve, now).otherwise(col("resolved_at"))
        new_alerts_df = alerts_df.join(
            existing_df.filter(is_open), "ingest_date", "left_anti"
        )
        alerts_df = existing_df.withColumn("resolved_at", resolved_at).unionByName(
            new_alerts_df
        )
    table.replace(alerts_df)
