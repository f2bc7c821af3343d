"""String trimming, transaction type normalization and CSV field parsing."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    translate,
    upper,
    when,
)

from tillwatch.schemas import KNOWN_TYPES, RISKY_TYPES

# Leading or trailing Unicode whitespace. The lookbehind avoids rescanning long inner runs.
_PADDING = r"(?U)\A\s++|\s(?<!\s\s)\s*+\z"

# Possessive quantifiers keep very long fields from overflowing the regex engine's stack.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD_AND_COMMA = rf"({_QUOTED}|[^,]*+),"


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return nullif(regexp_replace(text, _PADDING, ""), lit(""))


def normalized_type(raw_type: Column) -> Column:
    """Trim and uppercase the type, returning null if blank. Known types take a fast path."""
    trimmed = trim_to_null(raw_type)
    # The first upper() call on each executor spends seconds building Unicode case tables.
    is_ascii = length(raw_type) == octet_length(raw_type)
    return (
        when(raw_type.isin(*KNOWN_TYPES), raw_type)
        .when(is_ascii, translate(trimmed, ascii_lowercase, ascii_uppercase))
        .otherwise(upper(trimmed))
    )


def is_unknown_type(raw_type: Column) -> Column:
    """Return true if the normalized type is neither blank nor a known type. Never returns null."""
    return coalesce(~normalized_type(raw_type).isin(*KNOWN_TYPES), lit(False))


def is_risky_type(raw_type: Column) -> Column:
    """Return true if the normalized type is a transfer or a cash-out."""
    return normalized_type(raw_type).isin(*RISKY_TYPES)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of fields, preserving quotes.

    Unlike ``from_csv``, this needs no fixed field count and distinguishes empty from absent fields.
    """
    quote_aware = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    return when(line.contains('"'), quote_aware).otherwise(split(line, ","))


def csv_unquoted(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from :func:`split_csv_line`."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
