"""Edge case tests for column expressions. All inputs are synthetic."""

import math
from collections.abc import Callable
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, transform

from tests.support import make_df
from tillwatch.bounded import create_local_df
from tillwatch.functions import dates, labels, numbers, risk, text
from tillwatch.schemas import DOUBLE, INT, STRING, TIMESTAMP, TRANSACTIONS, build_schema


@pytest.fixture
def evaluate(spark):
    def apply(column_fn: Callable[[Column], Column], data_type, inputs) -> dict:
        df = create_local_df(spark, zip(inputs), build_schema(x=data_type))
        results = [row[0] for row in df.select(column_fn(col("x"))).collect()]
        return dict(zip(inputs, results, strict=True))

    return apply


def test_day_of_step_rounds_down(evaluate):
    cases = {
        -24: -2,
        0: -1,
        1: 0,
        24: 0,
        25: 1,
        721: 30,
        -(2**31): -89478486,
        None: None,
    }
    assert evaluate(dates.day_of_step, INT, cases) == cases


def test_utc_date_ignores_session_time_zone(evaluate):
    cases = {
        datetime(2025, 11, 1, tzinfo=UTC): date(2025, 11, 1),
        datetime(2025, 11, 1, 23, 59, 59, 999999, tzinfo=UTC): date(2025, 11, 1),
    }
    assert evaluate(dates.utc_date, TIMESTAMP, cases) == cases


def test_parses_hour_without_time_zone_conversion(evaluate):
    cases = {"2024-02-29": 0, "2025-11-02 23:59": 23, "2025-11-02T01:30:05.25+07:00": 1}
    invalid_inputs = [
        "2025-02-29",
        "2025-11-02T24:00",
        "2025-11-02Z",
        "2025-11-02T10",
        "743",
        "2024",
    ]
    cases |= dict.fromkeys([*invalid_inputs, None])
    assert evaluate(dates.written_hour, STRING, cases) == cases


def test_parse_decimal_accepts_only_decimal_strings(evaluate):
    cases = {"1.5e4": 15000.0, "-.5": -0.5, "+3.": 3.0}
    cases |= dict.fromkeys(
        ["NaN", "Infinity", "1d", "1,000", " 1", "1\n", "0x1p3", ".", ""]
    )
    assert evaluate(numbers.parse_decimal, STRING, cases) == cases


def test_parse_integer_accepts_only_int32(evaluate):
    cases = {"-2147483648": -(2**31), "+07": 7, "2147483648": None, "1.0": None}
    assert evaluate(numbers.parse_integer, STRING, cases) == cases


def test_format_fixed_point_rounds_exact_value_half_to_even(evaluate):
    values = [0.625, 0.375, 2.675, 0.005, -0.001, 1234567.891, 1e15]
    values += [
        2.0**50 + 0.25,
        -(2.0**45) - 0.125,
        1.2345678901234568e18,
        2.0**62,
        -1e23,
        1.7e308,
    ]
    cases = {value: f"{value:.2f}" for value in values} | {
        math.inf: None,
        math.nan: None,
    }
    assert evaluate(lambda x: numbers.format_fixed_point(x, 2), DOUBLE, cases) == cases


def test_transaction_types_are_trimmed_and_uppercased(evaluate):
    cases = {"\t Cash_Out\r\n": "CASH_OUT", "débit\N{NO-BREAK SPACE}": "DÉBIT"}
    cases |= dict.fromkeys([" ", None])
    assert evaluate(text.normalized_type, STRING, cases) == cases
    unknown_type_cases = {
        "debit ": False,
        "": False,
        None: False,
        "TRANSAC_TYPE.DEBIT": True,
    }
    assert (
        evaluate(text.is_unknown_type, STRING, unknown_type_cases) == unknown_type_cases
    )


def test_split_csv_line_handles_quoted_fields(evaluate):
    cases = {
        "a,,": ["a", "", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '5" disk,"': ['5" disk', '"'],
        '"' + 'x"",' * 20_000 + '"': ['x",' * 20_000],
    }
    actual = evaluate(
        lambda x: transform(text.split_csv_line(x), text.csv_unquoted), STRING, cases
    )
    assert actual == cases


@pytest.mark.parametrize(
    ("route", "parsed"),
    [
        (
            "form",
            {
                "1": True,
                "False": False,
                "TRUE": None,
                " 1": None,
                "2": None,
                '"1"': None,
            },
        ),
        (
            "edit",
            {"true": True, "0": False, "True": None, '"true"': None, "null": None},
        ),
        (
            "api",
            {
                "-2": True,
                "-0": False,
                "01": None,
                "0.5": None,
                "True": None,
                "[1]": None,
            },
        ),
        (
            "api",
            {
                '"TRUE"': True,
                r'"\u0031"': True,
                '" true"': False,
                '""': False,
                '"1': None,
            },
        ),
    ],
)
def test_parse_label_applies_route_specific_rules(evaluate, route, parsed):
    assert (
        evaluate(lambda x: labels.parse_label(lit(route), x), STRING, parsed) == parsed
    )


def test_risk_band_lower_bounds_are_inclusive(evaluate):
    cases = {0.7: "high", 0.699: "medium", 0.5: "medium", 0.499: "low", math.nan: "low"}
    assert evaluate(risk.risk_band, DOUBLE, cases) == cases


def test_risk_indicators_are_false_for_missing_inputs(spark):
    suspicious = {
        "oldbalanceorg": 1,
        "newbalanceorig": 0,
        "amount": 100_000.01,
        "type": "TRANSFER",
    }
    rows = [
        suspicious | {"isflaggedfraud": True},
        {
            "oldbalanceorg": 0,
            "newbalanceorig": 0,
            "amount": 100_000,
            "type": "transfer",
        },
        {"oldbalanceorg": math.nan, "newbalanceorig": 0, "amount": math.nan},
    ]
    indicators = (
        make_df(spark, TRANSACTIONS, rows).select(risk.risk_indicators()).collect()
    )
    assert [set(row) for row in indicators] == [{True}, {False}, {False}]
