"""Tests for parsing raw CSV lines, exports and JSON requests. Malformed inputs are synthetic."""

import json

import pytest
from pyspark.errors import PySparkException

from tests.support import make_df, make_log_row, collect_sorted
from tillwatch.bounded import create_local_df
from tillwatch.operators import exports, requests, validation
from tillwatch.operators.ledger import with_boolean_flags
from tillwatch.operators.raw_log import parse_log_lines
from tillwatch.schemas import (
    FILE_LINES,
    SCORE_REQUESTS,
    SOURCE_COLUMN_NAMES,
    TRANSACTION_LOG,
)
from tillwatch.session import with_setting

HEADER = ",".join(SOURCE_COLUMN_NAMES.values())


def make_file_lines_df(spark, files):
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return create_local_df(spark, rows, FILE_LINES)


def unpack(spark, *bodies):
    rows = [
        {"request_id": request_id, "body": body}
        for request_id, body in enumerate(bodies)
    ]
    return requests.unpack_requests(make_df(spark, SCORE_REQUESTS, rows + rows))


def batch(*records):
    return json.dumps({"new_data": records})


def test_log_lines_are_parsed_skipped_or_rejected_with_first_error(spark):
    valid_line = '0, x ,1e2,"C,""1""",,,"",,,1,'
    lines = [
        HEADER,
        valid_line,
        "",
        HEADER,
        valid_line,
        "1,a",
        valid_line + ",",
        ",,x,,,,,,,,",
        "1,,NaN,,,,,,,2,",
    ]
    files = {"a.csv": [*lines, "1,,,,,,,,,01,"], "b.csv.tmp": [HEADER, "junk"]}
    valid_df, rejected_df = parse_log_lines(make_file_lines_df(spark, files))
    expected_row = (0, " x ", 100.0, 'C,"1"', None, None, None, None, None, 1, None)
    assert collect_sorted(valid_df.drop("log_id")) == [expected_row, expected_row]
    assert len(set(collect_sorted(valid_df, "log_id"))) == 2
    expected_reasons = ["field_count", "field_count", "step", "money", "flag"]
    assert collect_sorted(rejected_df, "line_no", "reason") == list(
        enumerate(expected_reasons, 6)
    )


def test_each_export_is_parsed_with_its_own_header(spark):
    files = {
        "a": [
            "time, TimeStamp ,Type,amount,Is_Fraud",
            "1,2,ENUM.X.DEBIT, 5 ,1,surplus",
            "7",
        ],
        "b": ["amount,,transac_type,is_fraud", '"1,000",x,enum.DEBIT,1', ""],
    }
    cleaned_df = exports.clean_exports(make_file_lines_df(spark, files))
    assert collect_sorted(
        cleaned_df, "file_name", "line_no", *exports.EXPORT_COLUMNS[:3], "is_fraud"
    ) == [
        ("a", 2, "2", "DEBIT", 5.0, None),
        ("a", 3, None, None, None, None),
        ("b", 2, None, "enum.DEBIT", None, 1),
    ]


def test_rejected_export_rows_list_every_failed_rule(spark):
    lines = [
        "amount,transac_type,src_bal",
        "1,DEBIT,-2",
        "1,DEBIT",
        "0,debit,1",
        "1,DEBIT,n/a",
    ]
    parsed_df = exports.parse_export_lines(make_file_lines_df(spark, {"a": lines}))
    valid_df, rejected_df = exports.split_exports_by_validity(
        exports.with_strict_checks(parsed_df)
    )
    assert collect_sorted(valid_df, "line_no") == [(2,), (3,)]
    assert collect_sorted(rejected_df, "line_no", "reason") == [
        (4, "amount_ok,type_ok"),
        (5, "balances_ok"),
    ]


def test_mixed_column_names_are_normalized_to_log_schema(spark):
    mixed_df = spark.sql(
        "SELECT 'x' memo, 'n/a' amount, NULL nameOrig, 'C1' src_acc, '3' time_ind"
    )
    normalized_df = with_boolean_flags(
        exports.with_log_columns(mixed_df), keep_missing=True
    )
    assert normalized_df.columns == ["memo", *SOURCE_COLUMN_NAMES]
    assert collect_sorted(normalized_df, "step", "amount", "nameorig", "isfraud") == [
        (3, None, "C1", None)
    ]


def test_request_body_without_valid_batch_is_malformed(spark):
    payload = batch({"amount": 1})
    bodies = [
        None,
        "",
        payload[:-1],
        payload + " x",
        f"{payload},{payload}",
        f"[{payload}]",
        batch(),
    ]
    bodies += ['{"new_data": {"amount": 1}}', '{"New_Data": [{}]}', json.dumps(payload)]
    errors_df = requests.list_validation_errors(unpack(spark, *bodies))
    assert collect_sorted(errors_df) == [
        (i, 0, "body", "malformed") for i in range(len(bodies))
    ]


def test_deep_nesting_affects_no_other_field_or_record(spark):
    def make_body(leaf_json):
        nested_json = '{"a": [' * 2000 + leaf_json + "]}" * 2000
        return batch({"amount": 1, "extra": "?"}, {"amount": "?"}).replace(
            '"?"', nested_json
        )

    well_formed = make_body(r'"]\"}"')
    malformed = [
        make_body("1 2"),
        make_body("NaN"),
        make_body("[}"),
        make_body('"'),
        make_body("-[]"),
        f"{well_formed} x",
    ]
    assert collect_sorted(
        requests.list_validation_errors(unpack(spark, well_formed, *malformed))
    ) == [
        (0, 2, "amount", "wrong_kind"),
        *((i + 1, 0, "body", "malformed") for i in range(len(malformed))),
    ]


def test_duplicate_key_parsing_ignores_and_preserves_session_config(spark):
    conf_key = "spark.sql.variant.allowDuplicateKeys"
    results = []
    extra_fields = '"long": 0.12345678901234567890123, "big": 1E3, "memo": {"é\\n": 1, "é\\n": [null]}'
    bodies = [
        '{"new_data": [{"amount": "x", "amount": 2.5, ' + extra_fields + "}]}",
        '{"new_data": [], "new_data": [{"amount": 3}]}',
        '{"new_data": [{"amount": NaN, "amount": 4}]}',
        '{"new_data": [{"amount": 1, "amount": 5}]} x',
    ]
    for value in ("false", "true"):
        with with_setting(spark, conf_key, value):
            results.append(
                collect_sorted(unpack(spark, *bodies), "request_id", "amount", "record")
            )
            assert spark.conf.get(conf_key) == value
    assert results[0] == results[1]
    assert [amount for _, amount, _ in results[0]] == [2.5, 3.0, None, None]


def test_all_validation_errors_are_listed_per_record(spark):
    body = batch(
        {
            "amount": "-1e3",
            "step": "7.0",
            "time_ind": "noon",
            "created_at": "2025-11-02T10:00Z",
        },
        '{"amount": 1}',
        None,
        {"Amount": 1, "type": "", "transac_type": " wire"},
        {
            "amount": True,
            "step": 7.5,
            "nameOrig": 12,
            "ingest_date": "2025-11-31",
            "type": 3,
        },
    )
    invalid_fields = ["amount", "ingest_date", "nameOrig", "step", "type"]
    assert collect_sorted(
        requests.list_validation_errors(unpack(spark, body)).drop("request_id")
    ) == [
        (2, "record", "malformed"),
        (3, "record", "malformed"),
        (4, "amount", "missing"),
        (4, "type", "unknown_type"),
        *((5, name, "wrong_kind") for name in invalid_fields),
    ]


def test_aliases_are_used_only_for_missing_fields(spark):
    body = batch(
        {"type": "", "transac_type": " debit", "oldbalanceOrg": None, "src_bal": "2"},
        {
            "type": "A",
            "transac_type": "B",
            "oldbalanceOrg": "n/a",
            "src_bal": 2,
            "step": 2**31,
        },
        {"nameOrig": "", "src_acc": "C1", "time_ind": 3},
    )
    columns = ("record_no", "type", "oldbalanceorg", "step", "nameorig")
    assert collect_sorted(unpack(spark, body), *columns) == [
        (1, " debit", 2.0, None, None),
        (2, "A", None, None, None),
        (3, None, None, 3, ""),
    ]


def test_strict_normalization_raises_only_on_unknown_type(spark):
    valid_rows = [make_log_row(1, type=" debit"), make_log_row(2, type=None)]
    normalized_df = validation.normalize_types(
        make_df(spark, TRANSACTION_LOG, valid_rows), strict=True
    )
    assert collect_sorted(normalized_df, "status") == [("blank",), ("known",)]
    invalid_df = make_df(
        spark, TRANSACTION_LOG, [*valid_rows, make_log_row(3, type="WIRE")]
    )
    with pytest.raises(PySparkException, match="unknown transaction type: WIRE"):
        validation.normalize_types(invalid_df, strict=True).collect()


def test_string_length_limits_count_code_points(spark):
    emoji = "\U0001f9fe"
    balances = dict.fromkeys(["oldbalanceorg", "newbalanceorig", "oldbalancedest"], 0.0)
    row = make_log_row(
        1, nameorig=emoji * 100, namedest=emoji * 101, isfraud=None, **balances
    )
    violations_df = validation.find_constraint_violations(
        make_df(spark, TRANSACTION_LOG, [row])
    )
    expected = [
        (1, "namedest", "too_long", 101),
        (1, "newbalancedest", "missing", None),
    ]
    assert collect_sorted(violations_df) == expected
