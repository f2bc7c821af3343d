"""Tests for drift statistics, statistical test selection and reference date selection."""

import math
import re

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    day,
    make_df,
    make_log_row,
    collect_sorted,
    run_sql,
    write_tables,
)
from tillwatch.operators.ledger import assign_ingest_dates
from tillwatch.plans.monitoring import check_latest_snapshot
from tillwatch.queries import drift as queries
from tillwatch.queries import drift_sql
from tillwatch.schemas import TRANSACTION_LOG


def make_log_rows(*daily_columns):
    """Build log rows from one column-to-values mapping per day."""
    rows = [
        dict(zip(columns, values, strict=True), step=24 * day_index + 1)
        for day_index, columns in enumerate(daily_columns)
        for values in zip(*columns.values(), strict=True)
    ]
    return [make_log_row(log_id, **row) for log_id, row in enumerate(rows)]


def make_dated_log(spark, *daily_columns):
    return assign_ingest_dates(
        make_df(spark, TRANSACTION_LOG, make_log_rows(*daily_columns))
    )


def test_selects_drift_test_by_cardinality_and_sample_size(
    spark, tmp_path, many_partitions
):
    rng = np.random.default_rng(5)

    def generate_columns(size):
        return {
            "amount": rng.normal(size=size).round(1),
            "oldbalanceorg": rng.integers(5, size=size).astype(float),
            "newbalanceorig": rng.integers(6, size=size).astype(float),
            "oldbalancedest": rng.integers(2, size=size).astype(float),
            "type": rng.choice(["a", "b", "c"], size),
        }

    log_rows = make_log_rows(
        generate_columns(1000), generate_columns(1001), {}, generate_columns(40)
    )
    data_dir = write_tables(tmp_path, transaction_log=log_rows)
    report = queries.drift_report(spark, data_dir).toArrow()
    assert_same_rows(report, run_sql(data_dir, drift_sql.DRIFT_REPORT))
    tests_by_column = (
        report.sort_by("ingest_date")
        .to_pandas()
        .groupby("column_name")["test"]
        .agg(list)
    )
    assert (
        tests_by_column["amount"]
        == tests_by_column["newbalanceorig"]
        == ["ks", "wasserstein"]
    )
    assert (
        tests_by_column["oldbalanceorg"]
        == tests_by_column["type"]
        == ["chi_square", "jensen_shannon"]
    )
    assert (
        tests_by_column["oldbalancedest"]
        == tests_by_column["nameorig"]
        == ["z_test", "jensen_shannon"]
    )
    assert tests_by_column["newbalancedest"] == [None, None]


def assert_sketches_within_bound(spark, data_dir):
    exact_pdf = run_sql(data_dir, drift_sql.WASSERSTEIN_BETWEEN_ALL_DATES).to_pandas()
    approx_pdf = queries.drift_wasserstein_approx(spark, data_dir).toPandas()
    joined_pdf = approx_pdf.merge(
        exact_pdf, on=list(exact_pdf.columns[:-1]), suffixes=("", "_exact")
    )
    assert len(joined_pdf) == len(approx_pdf) == len(exact_pdf) > 0
    abs_error = (joined_pdf["statistic"] - joined_pdf["statistic_exact"]).abs()
    assert (abs_error <= 0.01 + 0.01 * joined_pdf["statistic_exact"]).all()


def test_approx_wasserstein_is_within_error_bound(spark, tmp_path):
    rng = np.random.default_rng(6)
    amounts = [
        rng.lognormal(8, 3, 2000),
        rng.lognormal(8, 3, 2000) * (rng.random(2000) < 0.3),
        rng.uniform(0, 1e6, 2000),
        rng.uniform(2e5, 8e5, 30),
        1e9 + rng.normal(size=2000),
        1e9 + rng.normal(0.1, size=2000),
        np.r_[1e9 + rng.normal(size=2000), 1e9 + 1e3],
        np.full(50, 5.0),
        np.full(50, 5.00001),
        np.array([3.0]),
    ]
    data_dir = write_tables(
        tmp_path, transaction_log=make_log_rows(*({"amount": a} for a in amounts))
    )
    assert_sketches_within_bound(spark, data_dir)


def test_approx_wasserstein_is_within_error_bound_on_sample_data(spark, sample_dir):
    assert_sketches_within_bound(spark, sample_dir)


def test_uses_rolling_baseline_without_training_run(spark, warehouse):
    warehouse.snapshots.write(make_dated_log(spark, {"amount": [1.0, 2.0]}), ["csv"])
    assert check_latest_snapshot(warehouse).isEmpty()
    warehouse.snapshots.write(make_dated_log(spark, {}, {}, {"amount": [1.0, 2.0]}))
    report_df = check_latest_snapshot(warehouse)
    assert (
        collect_sorted(report_df, "reference_date", "drift_share")
        == [(day(0), 0.0)] * 8
    )
    assert collect_sorted(
        warehouse.drift_history.read(), "ingest_date", "status", "critical"
    ) == [
        (day(0), "first_date", None),
        (day(2), "checked", False),
    ]
    assert collect_sorted(warehouse.report("rolling_baseline").read()) == [(day(2),)]


def get_shuffles(df):
    """Return the shuffle exchanges in a DataFrame's physical plan, from last to first."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"\bExchange (.*)", plan)
