"""Tests of query results and side outputs against hand-computed values for synthetic rows."""

import math
from datetime import UTC, datetime, timedelta
from unittest import mock

import pytest

from tests.support import (
    make_amount_model,
    day,
    make_df,
    make_log_row,
    collect_sorted,
    write_tables,
)
from tillwatch.learning.features import Feature
from tillwatch.operators.ledger import assign_ingest_dates
from tillwatch.queries.catalog import all_queries
from tillwatch.schemas import TRANSACTION_LOG
from tillwatch.sources import warehouse as warehouse_module
from tillwatch.sources.models import load_features
from tillwatch.sources.snapshots import SnapshotStore

NOON = datetime(2025, 11, 1, 12, tzinfo=UTC)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    def make_transaction(transaction_id, **overrides):
        flags = {"isfraud": False, "isflaggedfraud": False}
        return (
            make_log_row(0, id=transaction_id, ingest_date=day(0), **flags) | overrides
        )

    # Predictions with higher ids are more recent. The last one has no matching transaction.
    columns = ("id", "transaction_id", "prediction", "actual_label", "predict_proba")
    predictions = [
        (1, 2, True, True, 0.9),
        (2, 1, True, False, 0.7),
        (3, 2, False, True, 0.4),
        (4, 1, False, False, 0.1),
        (5, 3, False, None, 0.2),
        (6, 9, True, True, 0.8),
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        transaction_log=[
            make_log_row(
                1, oldbalanceorg=1, newbalanceorig=1, oldbalancedest=1, newbalancedest=1
            ),
            make_log_row(2, amount=20.0, isflaggedfraud=1),
            make_log_row(3, amount=20.0),
            make_log_row(4, step=25, type="WIRE", amount=50.0),
        ],
        all_transactions=[
            make_transaction(1),
            make_transaction(2, type=" debit", amount=30.0),
            make_transaction(3, step=25, ingest_date=day(1), type="WIRE", amount=50.0),
        ],
        predictions=[
            dict(
                zip(columns, row, strict=True),
                prediction_time=NOON + timedelta(minutes=row[0]),
            )
            for row in predictions
        ],
        training_runs=[
            {
                "run_id": run_id,
                "finished_at": NOON + timedelta(i),
                "training_date": day(i),
            }
            for i, run_id in enumerate(["good", "bad"])
        ],
        validation_scores=[
            {
                "run_id": run_id,
                "isfraud": label,
                "candidate_proba": score,
                "incumbent_proba": 0.5,
            }
            for run_id, scores in {"good": (0.1, 0.9), "bad": (0.9, 0.1)}.items()
            for label, score in zip((False, True), scores, strict=True)
        ],
        **make_amount_model(100.0),
    )


@pytest.fixture
def ask(spark, tables, warehouse):
    """Return a query runner that redirects side outputs to ``warehouse``."""

    def run_query(name, **options):
        with mock.patch.object(
            warehouse_module, "scratch_folder", return_value=warehouse.root
        ):
            return all_queries()[name](spark, tables, **options)

    return run_query


def test_audit_pages_returns_second_page_of_each_list(ask):
    page_df = ask("audit_pages", page=2, page_size=2)
    assert collect_sorted(page_df, "list_name", "row_no", "total", "pages", "id") == [
        ("all", 3, 5, 3, 3),
        ("all", 4, 5, 3, 2),
        ("non_fraud", 3, 3, 2, 3),
    ]


def test_lookup_returns_latest_match_by_prediction_or_transaction_id(ask):
    result_df = ask("lookup_by_either_id", ids=[2, 2, 4, 6])
    assert collect_sorted(result_df, "lookup_id", "matched_on", "id") == [
        (2, "transaction", 3),
        (4, "prediction", 4),
        (6, "none", None),
    ]


def test_feed_shows_scores_only_for_misclassified_rows_and_omits_ground_truth(ask):
    df = ask("reviewed_outcome_feed")
    assert collect_sorted(
        df, "row_no", "source", "id", "predict_proba", "transaction_data.amount"
    ) == [
        (1, "correct", 4, None, 10.0),
        (2, "incorrect", 3, 0.4, 30.0),
        (3, "incorrect", 2, 0.7, 10.0),
        (4, "correct", 1, None, 30.0),
    ]
    assert "isfraud" not in df.select("transaction_data.*").columns


def test_duplicate_missing_key_counts_as_one_lookup_miss(ask):
    assert collect_sorted(ask("daily_batch_summary")) == [
        (day(0), 3, 2, 2, 4, 1),
        (day(1), 1, 1, 1, 1, 0),
    ]


def test_quality_metrics_are_null_for_unlabeled_date(ask):
    columns = ("ingest_date", "labeled_count", "fraud_precision", "fraud_recall", "auc")
    assert collect_sorted(ask("daily_model_quality"), *columns) == [
        (day(0), 4, 0.5, 0.5, 0.75),
        (day(1), 0, None, None, None),
    ]


@pytest.mark.parametrize(
    "name", ["normalize_types", "apply_stored_features", "fit_feature_matrix"]
)
def test_unknown_types_are_quarantined(ask, warehouse, name):
    ask(name)
    invalid_df = warehouse.quarantine("unknown_types").read()
    assert collect_sorted(invalid_df, "type", "amount", "reason") == [
        ("WIRE", 50.0, "unknown_type")
    ]


def test_scaling_parameters_and_vocabulary_are_saved(spark, ask, warehouse):
    assert collect_sorted(ask("fit_feature_matrix"), "id", "amount") == [
        (1, -1.0),
        (2, 1.0),
    ]
    assert load_features(spark, warehouse.root)[0] == Feature("amount", 20.0, 10.0)
    ask("encode_learned_vocabulary")
    vocabulary_df = warehouse.report("type_vocabulary").read()
    assert collect_sorted(vocabulary_df) == [("DEBIT", 1), ("TRANSFER", 2), ("WIRE", 3)]


def test_constraint_check_reports_violations_and_writes_valid_rows(ask, warehouse):
    assert set(collect_sorted(ask("master_constraint_check"), "log_id")) == {
        (2,),
        (3,),
        (4,),
    }
    assert collect_sorted(warehouse.report("master_load").read(), "log_id") == [(1,)]


def test_serving_run_reports_last_promoted_run_and_latest_overall_training_date(
    ask, warehouse
):
    ask("run_promotion_log")
    run_df = warehouse.report("serving_run").read()
    assert collect_sorted(run_df, "run_id", "val_auc", "last_training_date") == [
        ("good", 1.0, day(1))
    ]


def test_drift_check_reads_existing_snapshot_store(spark, ask, tmp_path):
    log_df = make_df(
        spark, TRANSACTION_LOG, [make_log_row(1, step=25), make_log_row(2, step=100)]
    )
    SnapshotStore(spark, str(tmp_path / "store")).write(
        assign_ingest_dates(log_df), ["parquet"]
    )
    report_df = ask("check_latest_drift", snapshots=str(tmp_path / "store"))
    assert (
        collect_sorted(report_df, "ingest_date", "reference_date")
        == [(day(4), day(1))] * 8
    )
