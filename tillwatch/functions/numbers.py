"""Numeric parsing, validation and formatting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    coalesce,
    concat,
    format_number,
    get,
    isnan,
    lit,
    log2,
    lpad,
    ltrim,
    replace,
    split,
    transform,
    try_divide,
    when,
)

_DECIMAL = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER = r"\A[+-]?\d++\z"
_MAX_DIGITS = 309


def is_finite(value: Column) -> Column:
    """Return true unless the value is null, NaN or infinite. Never returns null."""
    # Spark orders NaN above infinity, so a single comparison excludes both.
    return value.isNotNull() & (F.abs(value) < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that it does not compare greater than every number."""
    return when(~isnan(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string with optional sign and exponent as a double, or null if invalid.

    Stricter than a cast, which also accepts ``NaN``, ``Infinity``, ``1d`` and padded text.
    """
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed digit string as a 32-bit integer, or null if invalid."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def integral_or_null(value: Column) -> Column:
    """Return the value if it has no fractional part, otherwise null."""
    return when(value % 1 == 0, value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def format_fixed_point(value: Column, digits: int) -> Column:
    """Format a double's exact value to ``digits`` decimals (half-even), or null if not finite."""
    # Spark formats a double from its shortest representation, which loses digits for large values.
    integer_part = value.cast("long")
    exact = integer_part.cast("decimal(19, 0)") + (value - integer_part).cast(
        "decimal(13, 12)"
    )
    zero_fraction = lit(f"{0:.{digits}f}"[1:])
    text = (
        when(F.abs(value) < 2.0**40, format_number(value, digits))
        .when(F.abs(value) < 2.0**62, format_number(exact, digits))
        .when(
            F.abs(value) < math.inf, concat(_format_large_integer(value), zero_fraction)
        )
    )
    return replace(text, lit(","))


def _format_large_integer(value: Column) -> Column:
    """Format a double too large for a long by repeatedly doubling its leading bits in decimal."""

    def double_digits(digits: Column, _: Column) -> Column:
        return transform(
            digits,
            lambda d, i: 2 * d % 10 + when(get(digits, i + 1) >= 5, 1).otherwise(0),
        )

    exponent = log2(F.abs(value)).cast("int") - 60
    mantissa = (F.abs(value) / F.pow(lit(2.0), exponent)).cast("long").cast("string")
    digits = split(lpad(mantissa, _MAX_DIGITS, "0"), "").cast("array<int>")
    text = array_join(
        aggregate(array_repeat(lit(0), exponent), digits, double_digits), ""
    )
    return concat(when(value < 0, "-").otherwise(""), ltrim(text, lit("0")))
