"""Tests that every query expressible in SQL matches its reference SQL on dirty, skewed data."""

from importlib import import_module

import pytest

from tests.support import assert_same_rows, run_sql, write_tables
from tillwatch.queries import models_sql
from tillwatch.queries.catalog import all_queries
from tillwatch.queries.shared_sql import DATED_LOG, NATURAL_KEY_SQL

QUERIES = all_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, rough_dir, name):
    assert_same_rows(
        QUERIES[name](spark, rough_dir).toArrow(),
        run_sql(rough_dir, REFERENCE_SQL[name]),
    )


@pytest.mark.parametrize(
    "name",
    [
        "audit_dashboard",
        "classification_report",
        "drift_history",
        "minority_neighbours",
        "prediction_lineage",
        "prediction_stats",
        "publish_audit_tables",
        "review_queue",
        "roc_auc",
        "roc_curve",
        "training_composition",
    ],
)
def test_query_matches_reference_sql_on_empty_tables(spark, tmp_path, name):
    input_dir = write_tables(tmp_path)
    assert_same_rows(
        QUERIES[name](spark, input_dir).toArrow(),
        run_sql(input_dir, REFERENCE_SQL[name]),
    )


@pytest.mark.parametrize("name", ["score_daily_predictions"])
def test_predictions_match_reference_sql_with_one_id_per_natural_key(
    spark, rough_dir, name
):
    predictions = QUERIES[name](spark, rough_dir).toArrow()
    actual = predictions.drop_columns("transaction_id")
    expected = run_sql(rough_dir, models_sql.LOG_PREDICTIONS)
    assert_same_rows(actual, expected.select(actual.column_names))

    key_ranks_sql = f"SELECT log_id, dense_rank() OVER (ORDER BY {NATURAL_KEY_SQL}) AS key FROM {DATED_LOG}"
    joined_pdf = predictions.join(
        run_sql(rough_dir, key_ranks_sql), "log_id"
    ).to_pandas()
    num_key_id_pairs = len(joined_pdf.drop_duplicates(["key", "transaction_id"]))
    assert (
        num_key_id_pairs
        == joined_pdf["key"].nunique()
        == joined_pdf["transaction_id"].nunique()
    )
    stored_ids = run_sql(rough_dir, "SELECT id FROM all_transactions")["id"].to_pylist()
    has_existing_id = joined_pdf["existing_id"].notna()
    assert (joined_pdf["transaction_id"].isin(stored_ids) == has_existing_id).all()
    assert (joined_pdf["transaction_id"] == joined_pdf["existing_id"])[
        has_existing_id
    ].all()
