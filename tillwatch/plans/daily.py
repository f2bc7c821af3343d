"""The daily job: ingest a date, check it for drift, retrain if needed, and score it."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, count_if

from tillwatch.bounded import create_local_df
from tillwatch.functions.dates import FIRST_DATE, day_of_date
from tillwatch.learning.boosting import DEFAULT_SETTINGS, BoostSettings
from tillwatch.operators.drift import DEFAULT_RULES, DriftRules
from tillwatch.operators.ledger import assign_ingest_dates
from tillwatch.operators.monitoring import plan_history
from tillwatch.plans.ingestion import ingest_slices, load_day, partition_arrivals
from tillwatch.plans.monitoring import get_required_dates, record_checks
from tillwatch.plans.scoring import score_ingested
from tillwatch.plans.training import retrain
from tillwatch.schemas import BOOLEAN, DATE, LONG, build_schema
from tillwatch.sources.warehouse import Warehouse

DAY_SUMMARY_SCHEMA = build_schema(
    ingest_date=DATE,
    ingested_rows=LONG,
    reference_date=DATE,
    critical=BOOLEAN,
    retrained=BOOLEAN,
    promoted=BOOLEAN,
    rejected_rows=LONG,
    scored_rows=LONG,
    predicted_frauds=LONG,
)


def run_day(
    warehouse: Warehouse,
    log: DataFrame | None = None,
    ingest_date: date | None = None,
    settings: BoostSettings = DEFAULT_SETTINGS,
    rules: DriftRules = DEFAULT_RULES,
    csv_path: str | None = None,
) -> DataFrame:
    """Run the pipeline for one date (the latest by default) and return a one-row summary.

    Each step skips work completed by an earlier attempt, so an interrupted job can simply be
    rerun. A date with no rows returns an empty DataFrame.

    Args:
        log: The source log, whose new rows are partitioned first. If omitted, the job uses the
            warehouse's existing partitions.
        csv_path: CSV files to load ``ingest_date`` from if it has not been partitioned.
    """
    warehouse.create_tables()
    if log is not None:
        partition_arrivals(warehouse, log)
    if csv_path and ingest_date:
        partition_arrivals(
            warehouse, load_day(warehouse, day_of_date(ingest_date), csv_path)
        )
    dates = sorted(
        FIRST_DATE + timedelta(int(day)) for day in warehouse.log.partition_folders()
    )
    ingest_date = ingest_date or max(dates, default=None)
    if ingest_date not in dates:
        return create_local_df(warehouse.spark, [], DAY_SUMMARY_SCHEMA)

    ingest_result = ingest_slices(
        warehouse, load_day(warehouse, day_of_date(ingest_date))
    ).first()
    drift_result = _get_or_run_drift_check(warehouse, dates, ingest_date, rules)
    training_run = (
        retrain(warehouse, settings, on_date=ingest_date)
        if drift_result.critical
        else None
    )
    score_ingested(warehouse, [ingest_date])

    predictions = warehouse.predictions.read([ingest_date])
    scored_rows, predicted_frauds = predictions.agg(
        count("*"), count_if("prediction")
    ).first()
    summary = Row(
        ingest_date=ingest_date,
        ingested_rows=ingest_result.record_count,
        reference_date=drift_result.reference_date,
        critical=drift_result.critical,
        retrained=bool(drift_result.critical),
        promoted=bool(training_run and training_run.promoted),
        rejected_rows=ingest_result.record_count - scored_rows,
        scored_rows=scored_rows,
        predicted_frauds=predicted_frauds,
    )
    return create_local_df(warehouse.spark, [summary], DAY_SUMMARY_SCHEMA)


def _get_or_run_drift_check(
    warehouse: Warehouse, dates: list[date], ingest_date: date, rules: DriftRules
) -> Row:
    """Return the date's drift result, reusing a stored one as retraining changes the reference."""

    def read_stored_result() -> Row | None:
        return (
            warehouse.drift_history.read()
            .filter(col("ingest_date") == ingest_date)
            .first()
        )

    if drift_result := read_stored_result():
        return drift_result
    checks = [
        plan_history(dates, warehouse.models.runs.read())[dates.index(ingest_date)]
    ]
    dated_df = assign_ingest_dates(
        warehouse.log.read(map(day_of_date, get_required_dates(checks)))
    )
    record_checks(warehouse, dated_df, checks, rules)
    return read_stored_result()
