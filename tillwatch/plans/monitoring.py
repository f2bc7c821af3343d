"""Run drift checks by date and maintain the history of results."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.bounded import create_local_df
from tillwatch.operators import monitoring
from tillwatch.operators.drift import DEFAULT_RULES, DriftRules
from tillwatch.operators.monitoring import PlannedCheck
from tillwatch.schemas import DATE, build_schema
from tillwatch.session import materialize
from tillwatch.sources.warehouse import Warehouse


def record_checks(
    warehouse: Warehouse,
    df: DataFrame,
    checks: Sequence[PlannedCheck],
    rules: DriftRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the planned checks and upsert their results into the drift history by ``ingest_date``.

    A check that cannot run is recorded with the reason in its ``status``. Returns the
    underlying per-column drift report.
    """
    report = materialize(
        monitoring.gated_report(df, monitoring.checkable_pairs(checks), rules)
    )
    history = warehouse.drift_history
    unchanged_df = history.read().filter(
        ~col("ingest_date").isin([c.ingest_date for c in checks])
    )
    history.replace(unchanged_df.unionByName(monitoring.with_verdicts(checks, report)))
    return report


def record_history(
    warehouse: Warehouse, df: DataFrame, rules: DriftRules = DEFAULT_RULES
) -> DataFrame:
    """Check each date in ``df`` against the reference as of that date; return the drift history."""
    checks = monitoring.plan_history(
        monitoring.dates_of(df), warehouse.models.runs.read()
    )
    record_checks(warehouse, df, checks, rules)
    return warehouse.drift_history.read()


def check_latest_snapshot(
    warehouse: Warehouse, rules: DriftRules = DEFAULT_RULES
) -> DataFrame:
    """Compare the latest snapshot with that of the last training date; return a per-column report.

    Until a model has been trained, the reference is a rolling baseline: the latest snapshot is
    compared with the previous one and then becomes the new baseline.
    """
    snapshots, checks = warehouse.snapshots, []
    if latest_date := snapshots.latest_date():
        training_dates = monitoring.training_dates(warehouse.models.runs.read())
        training_date = next(reversed(training_dates.values()), None)
        checks.append(
            monitoring.plan_check(snapshots.dates(), latest_date, training_date)
        )
    report = record_checks(
        warehouse, snapshots.read(get_required_dates(checks)), checks, rules
    )
    if latest_date and training_date is None:
        baseline = create_local_df(
            warehouse.spark, [(latest_date,)], build_schema(baseline_date=DATE)
        )
        warehouse.report("rolling_baseline").replace(baseline)
    return report


def get_required_dates(checks: Sequence[PlannedCheck]) -> set[date]:
    """Return the dates that must be read to run the planned checks."""
    return {day for pair in monitoring.checkable_pairs(checks) for day in pair}
