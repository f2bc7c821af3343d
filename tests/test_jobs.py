"""Tests for batch job outputs, failure recovery and idempotency."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from tests.support import (
    make_amount_model,
    day,
    make_df,
    make_log_row,
    collect_sorted,
    stopped_at,
    write_tables,
)
from tillwatch.bounded import create_local_df
from tillwatch.operators.exports import clean_exports
from tillwatch.plans import auditing, requests
from tillwatch.schemas import (
    LABEL_UPDATES,
    SCORE_REQUESTS,
    STRING,
    TRANSACTION_LOG,
    build_schema,
)
from tillwatch.sources.warehouse import Warehouse

NOON = datetime(2025, 11, 1, 12, 0, 0, 123456, UTC)


@pytest.fixture
def log(spark):
    schema = build_schema(TRANSACTION_LOG, source_file=STRING)
    return lambda *rows: make_df(
        spark, schema, [row | {"source_file": "made_up"} for row in rows]
    )


@pytest.fixture
def stocked(spark, tmp_path):
    """Return a warehouse with two transactions, three matching predictions and an orphaned one."""
    flags = {"isfraud": False, "isflaggedfraud": None}
    transactions = [
        make_log_row(0, id=1, ingest_date=day(0), **flags),
        make_log_row(0, id=2, ingest_date=day(1), step=25, amount=math.nan, **flags),
    ]
    predictions = [
        {
            "id": prediction_id,
            "transaction_id": transaction_id,
            "prediction": prediction_id == 11,
            "actual_label": False if prediction_id == 11 else None,
            "predict_proba": 0.5,
            "prediction_time": NOON + timedelta(minutes=prediction_id),
        }
        for prediction_id, transaction_id in {10: 1, 11: 1, 12: 2, 13: 4}.items()
    ]
    tables = {
        "all_transactions": transactions,
        "predictions": predictions,
        **make_amount_model(100.0),
    }
    data_dir = write_tables(tmp_path / "tables", **tables)
    return Warehouse(spark, str(tmp_path / "warehouse"), data_dir)


def test_refresh_enqueues_new_cases_and_dequeues_labeled_cases(spark, stocked, log):
    def refresh(*labeled_ids):
        updates = [
            (i, "form", target_id, None, "1", NOON)
            for i, target_id in enumerate(labeled_ids)
        ]
        log_df = log(
            make_log_row(1, amount=500.0),
            make_log_row(2, step=25, amount=500.0),
            make_log_row(3, step=25),
        )
        auditing.refresh(
            stocked, create_local_df(spark, updates, LABEL_UPDATES), log_df
        )
        columns = ("id", "log_id", "actual_label", "display_index", "queue_rank")
        return collect_sorted(auditing.get_current_audit_lists(stocked), *columns)

    with stopped_at("predictions"):
        refresh(10, 14)
    existing_rows = [
        (10, None, True, 3, None),
        (11, None, False, 2, None),
        (12, None, None, 2, None),
    ]
    assert refresh(10, 14) == [
        *existing_rows,
        (14, 2, None, 1, 1),
        (15, 3, None, 1, None),
    ]
    assert refresh(10, 14)[3] == (14, 2, None, 1, 1)
    assert refresh(10, 14, 14)[3] == (14, 2, True, 1, None)
    lookup_rows = collect_sorted(
        auditing.look_up(stocked, [1, 4, 14]), "matched_on", "id", "actual_label"
    )
    assert lookup_rows == [
        ("none", None, None),
        ("prediction", 14, True),
        ("transaction", 11, False),
    ]


def test_dashboard_publishes_misclassified_predictions(stocked):
    assert collect_sorted(
        auditing.publish_dashboard(stocked), "total_predictions", "fp"
    ) == [(3, 1)]
    misclassified_df = stocked.report("dashboard_mistakes").read()
    assert collect_sorted(misclassified_df, "error_kind", "id") == [
        ("false_positive", 11)
    ]


def read_json_lines(table):
    paths = sorted(Path(table.path).glob("*/*.json"))
    return [
        json.loads(line) for path in paths for line in path.read_text().splitlines()
    ]


def test_export_writes_standard_json_sorted_newest_first(stocked, many_partitions):
    auditing.export_json(stocked)
    export_names = ("predictions", "frauds", "non_frauds")
    predictions, frauds, non_frauds = (
        read_json_lines(auditing.get_export_table(stocked, name))
        for name in export_names
    )
    assert [
        [row["id"] for row in rows] for rows in (predictions, frauds, non_frauds)
    ] == [
        [12, 11, 10],
        [11],
        [12, 10],
    ]
    assert (len(predictions[0]), len(frauds[0]), len(non_frauds[0])) == (18, 17, 17)
    assert predictions[0]["amount"] is None and predictions[0]["nameOrig"] == "C1"
    assert predictions[0]["prediction_time"] == "2025-11-01T12:12:00.123456Z"


def test_pathological_json_requests_do_not_fail_batch(spark, stocked):
    # Synthetic extra field values that are valid JSON but hard to represent.
    extras = ["1e400", r'"\ud800"', "[" * 5000 + "]" * 5000, "9" * 60]
    bodies = [
        '{"new_data": [{"amount": 1, "extra": ' + extra + "}]}" for extra in extras
    ]
    rows = [(request_id, NOON, body) for request_id, body in enumerate(bodies)]
    requests.answer_requests(stocked, create_local_df(spark, rows, SCORE_REQUESTS))
    summaries = collect_sorted(
        requests.request_summaries(stocked).read(), "request_id", "scored_records"
    )
    assert summaries == [(0, 1), (1, 1), (2, 1), (3, 1)]
    assert [
        row["record"]["amount"] for row in read_json_lines(requests.responses(stocked))
    ] == [1] * 4


def test_accepts_duplicate_json_keys_and_rejects_trailing_text(spark, stocked):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    valid_body = '{"new_data": [{"amount": 1}]}'
    duplicate_key_body = (
        '{"new_data": [{"amount": 1}, {"amount": 2, "memo": 1, "memo": 2}]}'
    )
    bodies = [
        duplicate_key_body,
        f" {valid_body}\n",
        f"{valid_body}] junk",
        f"{valid_body}, 1]",
        f"{valid_body}, {valid_body}",
    ]
    rows = [(request_id, NOON, body) for request_id, body in enumerate(bodies)]
    requests.answer_requests(stocked, create_local_df(spark, rows, SCORE_REQUESTS))
    summaries = collect_sorted(
        requests.request_summaries(stocked).read(), "request_id", "scored_records"
    )
    assert summaries == [(0, 2), (1, 1), (2, 0), (3, 0), (4, 0)]


def test_responses_preserve_request_fields(spark, stocked):
    record = {
        "amount": "250",
        "src_bal": 1.5,
        "device": {"kind": "phone"},
        "prediction": "x",
    }
    body = json.dumps({"new_data": [record, {"amount": None}]})
    requests_df = create_local_df(
        spark, [(1, NOON, body), (2, NOON, "{")], SCORE_REQUESTS
    )
    with stopped_at("request_summaries"):
        requests.answer_requests(stocked, requests_df)
    requests.answer_requests(stocked, requests_df)
    (response,) = read_json_lines(requests.responses(stocked))
    assert (response["record"], response["prediction"]) == (record, 1)
    rejected_df = stocked.quarantine("requests").read()
    assert collect_sorted(rejected_df, "request_id", "record_no") == [(1, 2), (2, 0)]
    assert collect_sorted(rejected_df, "record") == [("{",), ('{"amount":null}',)]
    (accepted_row,) = requests.validate_and_store_requests(
        stocked, requests_df
    ).accepted.collect()
    assert json.loads(accepted_row.record) == record
