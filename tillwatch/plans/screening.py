"""Validate incoming rows, pass valid ones downstream and quarantine the rest for repair."""

from pyspark.sql import Column, DataFrame

from tillwatch.operators.validation import ValidationResult, split_by_reason
from tillwatch.session import run_concurrently
from tillwatch.sources.warehouse import Warehouse


def quarantine_invalid_rows(
    warehouse: Warehouse, name: str, df: DataFrame, key: str, *reasons: Column
) -> DataFrame:
    """Quarantine rows with a rejection reason, once per ``key``, and return the valid rows."""
    accepted, rejected = split_by_reason(df, *reasons)
    warehouse.quarantine(name).append_new(rejected, [key])
    return accepted


def write_validation_result(
    warehouse: Warehouse, name: str, result: ValidationResult
) -> ValidationResult:
    """Write accepted rows to a report and rejected rows to quarantine; return both as stored."""
    return ValidationResult(
        *run_concurrently(
            warehouse.spark,
            lambda: warehouse.report(name).replace(result.accepted),
            lambda: warehouse.quarantine(name).replace(result.rejected),
        )
    )
