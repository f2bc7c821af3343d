"""Validation rules and constraint checks for log rows and predictions.

A *reason* is a column expression that names the first rule a row violates, or is null for a
valid row. :func:`split_by_reason` uses it to separate accepted rows from those to quarantine.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    raise_error,
    struct,
    when,
)

from tillwatch.functions.numbers import is_finite
from tillwatch.functions.text import is_unknown_type, normalized_type
from tillwatch.schemas import DETAIL_COLUMNS, KNOWN_TYPES

# Maximum length in characters of each string column in the master table's strict schema.
MAX_TEXT_LENGTHS = {"type": 50, "nameorig": 100, "namedest": 100}


class ValidationResult(NamedTuple):
    """Rows that passed validation, and rejected rows with their ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def split_by_reason(df: DataFrame, *reasons: Column) -> ValidationResult:
    """Split rows into accepted and rejected, recording the first reason that applies."""
    reason = coalesce(*reasons)
    return ValidationResult(
        df.filter(reason.isNull()),
        df.filter(reason.isNotNull()).withColumn("reason", reason),
    )


def missing_step() -> Column:
    """Return the rejection reason for a null ``step``, which cannot be mapped to a date."""
    return when(col("step").isNull(), "missing_step")


def unknown_type() -> Column:
    """Return the rejection reason for an unknown ``type``, whose features cannot be computed."""
    return when(is_unknown_type(col("type")), "unknown_type")


def unscorable_reason() -> Column:
    """Return the rejection reason for a row that cannot be scored."""
    return coalesce(
        when(~is_finite(col("amount")), "non_finite_amount"), unknown_type()
    )


def normalize_types(df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Normalize ``type``, keeping ``raw_type`` and adding a ``status``: blank, known or unknown.

    In strict mode an unknown type fails the query instead.
    """
    raw_type = col("type")
    normalized = normalized_type(raw_type)
    status = when(normalized.isNull(), "blank").when(
        normalized.isin(*KNOWN_TYPES), "known"
    )
    if strict:
        error_message = concat(lit("unknown transaction type: "), raw_type)
        df = df.filter(assert_true(~is_unknown_type(raw_type), error_message).isNull())
    return df.withColumns(
        {
            "raw_type": raw_type,
            "type": normalized,
            "status": status.otherwise("unknown"),
        }
    )


def find_constraint_violations(log: DataFrame) -> DataFrame:
    """Return one row per log row and column that violates the master table's strict schema."""
    rejected_df = validate_for_master(log).rejected
    return rejected_df.select(
        "log_id", inline(array(*map(_check_column_constraints, DETAIL_COLUMNS)))
    ).filter(col("violation").isNotNull())


def validate_for_master(log: DataFrame) -> ValidationResult:
    """Validate log rows against the master table's strict not-null and length constraints."""
    return split_by_reason(
        log, *(_check_column_constraints(name)["violation"] for name in DETAIL_COLUMNS)
    )


def find_prediction_violations(
    predictions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return one row per prediction and violation: no transaction or probability outside [0, 1]."""
    ids = transactions.select(
        col("id").alias("transaction_id"), lit(True).alias("found")
    )
    violations = array(
        when(col("found").isNull(), "no_transaction"),
        when(~col("predict_proba").between(0, 1), "probability_range"),
    )
    return (
        predictions.join(ids, "transaction_id", "left")
        .select(
            "id",
            explode(violations).alias("violation"),
            "transaction_id",
            "predict_proba",
        )
        .filter(col("violation").isNotNull())
    )


def require_valid_probability(probability: Column) -> Column:
    """Return the probability, failing the query if it is null or outside [0, 1]."""
    return when(probability.between(0, 1), probability).otherwise(
        raise_error("the model gave a probability outside 0 to 1")
    )


def _check_column_constraints(name: str) -> Column:
    invalid_length = lit(None).cast("int")
    if name in MAX_TEXT_LENGTHS:
        invalid_length = when(length(name) > MAX_TEXT_LENGTHS[name], length(name))
    violation = when(col(name).isNull(), "missing").when(
        invalid_length.isNotNull(), "too_long"
    )
    return struct(
        lit(name).alias("column_name"),
        violation.alias("violation"),
        invalid_length.alias("text_length"),
    )
