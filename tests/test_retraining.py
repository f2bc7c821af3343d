"""Tests for retraining, model promotion, the daily job and the streaming loop."""

import os
import threading
from dataclasses import replace

import pytest

from tests.support import (
    FULL_BOOST_SETTINGS,
    FAST_BOOST_SETTINGS,
    make_amount_model,
    day,
    make_df,
    make_log_row,
    collect_sorted,
    run_sql,
    stopped_at,
    write_tables,
)
from tillwatch.plans import daily
from tillwatch.queries import drift_sql, models, models_sql
from tillwatch.queries.shared_sql import AUDIT_ROWS, IS_KNOWN_OR_NULL_TYPE
from tillwatch.schemas import TRANSACTION_LOG
from tillwatch.sources.table import Table
from tillwatch.sources.warehouse import Warehouse

ROWS_PER_DAY = 40


def make_day_rows(day_index, shift=0.0):
    """Generate a day of rows where 25% are high-amount fraud. ``shift`` simulates balance drift."""
    balance_columns = ("oldbalanceorg", "newbalanceorig", "oldbalancedest")
    return [
        make_log_row(
            1000 * day_index + i,
            step=24 * day_index + 1,
            amount=10.0 if i % 4 else 1000.0,
            isfraud=int(i % 4 == 0),
            **dict.fromkeys(balance_columns, shift + i),
        )
        for i in range(ROWS_PER_DAY)
    ]


def to_master_rows(rows, ingest_date):
    return [
        row
        | {"id": row["log_id"], "ingest_date": ingest_date}
        | {"isfraud": bool(row["isfraud"]), "isflaggedfraud": False}
        for row in rows
    ]


@pytest.fixture
def stocked(spark, tmp_path):
    def make_warehouse(**tables):
        return Warehouse(
            spark, str(tmp_path / "warehouse"), write_tables(tmp_path / "in", **tables)
        )

    return make_warehouse


def test_retraining_from_feedback_achieves_high_validation_auc(spark, sample_dir):
    run = models.retrain_and_promote(spark, sample_dir, FULL_BOOST_SETTINGS).first()
    class_counts_sql = f"""
        SELECT count(*) AS n FROM {AUDIT_ROWS} WHERE {IS_KNOWN_OR_NULL_TYPE}
        GROUP BY coalesce(actual_label, prediction) ORDER BY n"""
    fraud_count, non_fraud_count = run_sql(sample_dir, class_counts_sql)[
        "n"
    ].to_pylist()
    assert (run.labeled_rows, run.fraud_rows) == (
        fraud_count + non_fraud_count,
        fraud_count,
    )
    assert run.val_rows == round(0.2 * fraud_count) + round(0.2 * non_fraud_count)
    assert run.train_rows == 2 * (non_fraud_count - round(0.2 * non_fraud_count))
    assert run.val_auc >= 0.95 and run.promoted == (run.val_auc > run.incumbent_auc)


def test_daily_job_resumes_after_failure_at_any_step(spark, stocked):
    warehouse = stocked(
        all_transactions=to_master_rows(make_day_rows(0), day(0)),
        **make_amount_model(100.0, -2.0),
    )
    rows = [
        *make_day_rows(0),
        *make_day_rows(1, shift=500),
        make_log_row(2000, step=25, type="WIRE"),
    ]
    log_df = make_df(spark, TRANSACTION_LOG, rows)
    for table in ("transactions", "drift_history", "training_runs"):
        with stopped_at(table):
            daily.run_day(warehouse, log_df, settings=FAST_BOOST_SETTINGS)
    assert warehouse.models.serving().version == 0
    with stopped_at("predictions", after_write=True):
        daily.run_day(warehouse, log_df, settings=FAST_BOOST_SETTINGS)

    summary_df = daily.run_day(warehouse, log_df, day(1), FAST_BOOST_SETTINGS)
    assert collect_sorted(summary_df) == [
        (day(1), 41, day(0), True, True, True, 1, 40, 10)
    ]
    assert (
        warehouse.log.read().count()
        == warehouse.transactions.read().count()
        == len(rows)
    )
    assert collect_sorted(warehouse.predictions.read(), "model_version") == [(1,)] * 40
    assert collect_sorted(
        warehouse.models.runs.read(), "training_date", "labeled_rows"
    ) == [(day(0), 40)]
    assert collect_sorted(warehouse.quarantine("unscorable_rows").read(), "log_id") == [
        (2000,)
    ]
    assert daily.run_day(warehouse, ingest_date=day(5)).isEmpty()


def test_daily_summary_matches_drift_history(spark, tiny_dir):
    summary = models.daily_run(spark, tiny_dir, FAST_BOOST_SETTINGS).first()
    latest_drift = (
        run_sql(tiny_dir, drift_sql.DRIFT_HISTORY)
        .sort_by("ingest_date")
        .to_pylist()[-1]
    )
    shared_columns = ("ingest_date", "reference_date", "critical")
    assert [summary[name] for name in shared_columns] == [
        latest_drift[name] for name in shared_columns
    ]
    prediction_dates = run_sql(tiny_dir, models_sql.LOG_PREDICTIONS)[
        "ingest_date"
    ].to_pylist()
    assert summary.scored_rows == prediction_dates.count(summary.ingest_date)
