"""Detect data drift between dates in the transaction log to decide whether to retrain.

Unless stated otherwise, each date is compared with the previous date that has rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.bounded import create_local_df
from tillwatch.operators import drift, monitoring
from tillwatch.operators.drift_measures import (
    COMPARISON,
    DatePair,
    distribution_measures,
    flag_measures,
)
from tillwatch.operators.drift_sketch import build_daily_sketches, compare_sketches
from tillwatch.operators.ledger import assign_ingest_dates
from tillwatch.plans.monitoring import check_latest_snapshot, record_history
from tillwatch.schemas import (
    FLAG_COLUMNS,
    MONEY_COLUMNS,
    RETRAINING_SCHEDULE,
    TEXT_COLUMNS,
)
from tillwatch.sources.inputs import read_input
from tillwatch.sources.snapshots import SnapshotStore
from tillwatch.sources.warehouse import Warehouse

_COMPARED = (*COMPARISON, "reference_values", "current_values")


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test on each money column."""
    results = _run_daily_drift_test(spark, data_dir, MONEY_COLUMNS, "ks")
    return results.select(*_COMPARED, "statistic", "p_value", "drifted")


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each money column's Wasserstein distance, in reference-date standard deviations."""
    results = _run_daily_drift_test(spark, data_dir, MONEY_COLUMNS, "wasserstein")
    return results.select(*_COMPARED, "distance", "statistic", "drifted")


def drift_wasserstein_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the normalized Wasserstein distance for all date pairs, to within 0.01 plus 1%."""
    measures = compare_sketches(
        build_daily_sketches(_rows(spark, data_dir), MONEY_COLUMNS)
    )
    return drift.with_outcome(measures, "wasserstein").select(
        *_COMPARED, "statistic", "drifted"
    )


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of each text column's counts against the reference proportions."""
    results = _run_daily_drift_test(spark, data_dir, TEXT_COLUMNS, "chi_square")
    return results.select(
        *_COMPARED, "unseen_categories", "statistic", "p_value", "drifted"
    )


def drift_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a z-test for changes in the fraud rate and the source system's fraud flag rate."""
    df, date_pairs, _ = _load_consecutive_date_pairs(spark, data_dir)
    results = drift.with_outcome(flag_measures(df, date_pairs, FLAG_COLUMNS), "z_test")
    share_columns = ("reference_share", "current_share")
    return results.select(*_COMPARED, *share_columns, "statistic", "p_value", "drifted")


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon distance for the transaction type and account distributions."""
    results = _run_daily_drift_test(spark, data_dir, TEXT_COLUMNS, "jensen_shannon")
    return results.select(*_COMPARED, "categories", "statistic", "drifted")


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test all eight monitored columns, choosing each test by column type and sample size."""
    df, date_pairs, row_count = _load_consecutive_date_pairs(spark, data_dir)
    return drift.drift_report(
        df, date_pairs, monitoring.MONITORED_COLUMNS, size=row_count
    )


def drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each date for drift against its effective training date or the rolling baseline."""
    warehouse = Warehouse.scratch(spark, data_dir, "training_runs")
    return record_history(warehouse, _rows(spark, data_dir))


def check_latest_drift(
    spark: SparkSession, data_dir: str, snapshots: str | None = None
) -> DataFrame:
    """Compare the latest daily snapshot with the last training date's snapshot, per column.

    ``snapshots`` is the path of an existing store. If omitted, snapshots are built from the log.
    """
    warehouse = Warehouse.scratch(spark, data_dir, "training_runs")
    if snapshots:
        warehouse.snapshots = SnapshotStore(spark, snapshots)
    else:
        warehouse.snapshots.write(_rows(spark, data_dir), ["parquet"])
    return check_latest_snapshot(warehouse).select(
        "column_name",
        *DatePair._fields,
        "test",
        "statistic",
        "drifted",
        "drift_share",
        "critical"
    )


def retrain_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates when drift would have triggered retraining; each resets the reference."""
    snapshots = Warehouse.scratch(spark).snapshots
    snapshot_df = snapshots.write(_rows(spark, data_dir), ["parquet"])
    entries = monitoring.retrain_schedule(
        monitoring.count_dates(snapshot_df), snapshots.read
    )
    return create_local_df(spark, entries, RETRAINING_SCHEDULE)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_ingest_dates(read_input(spark, data_dir, "transaction_log"))


def _load_consecutive_date_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[DatePair], int]:
    """Return the log with ingest dates, its consecutive date pairs, and the total row count."""
    df = _rows(spark, data_dir)
    counts_by_date = monitoring.count_dates(df)
    return (
        df,
        monitoring.consecutive_pairs(list(counts_by_date)),
        sum(counts_by_date.values()),
    )


def _run_daily_drift_test(
    spark: SparkSession, data_dir: str, columns: Sequence[str], test: str
) -> DataFrame:
    df, date_pairs, row_count = _load_consecutive_date_pairs(spark, data_dir)
    return drift.with_outcome(
        distribution_measures(df, date_pairs, columns, row_count), test
    )
