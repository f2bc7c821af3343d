"""Parse raw CSV log files line by line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    greatest,
    inline,
    lit,
    nullif,
    size,
    struct,
    when,
)

from tillwatch.bounded import prepare_lookup
from tillwatch.functions.numbers import parse_decimal, parse_integer
from tillwatch.functions.text import split_csv_line, csv_unquoted
from tillwatch.operators.ordering import number_rows
from tillwatch.operators.validation import ValidationResult
from tillwatch.schemas import FILE_LINES, FLAG_COLUMNS, LOG_COLUMNS, MONEY_COLUMNS

_MAX_LINES_PER_FILE = 10**10


def parse_log_lines(lines: DataFrame) -> ValidationResult:
    """Parse file lines into typed log rows and rejected lines with their location and reason.

    Only ``*.csv`` files are parsed. Empty lines and repeated headers are skipped. The rejection
    reason is the first failed check, in order: ``field_count``, ``step``, ``money``, ``flag``.
    Valid rows get a ``log_id`` that increases with file name, then line number.
    """
    split_df = _extract_data_lines(lines).withColumn(
        "fields", split_csv_line(col("line_text"))
    )
    raw_fields_df = split_df.withColumns(
        {
            name: nullif(csv_unquoted(get("fields", index)), lit(""))
            for index, name in enumerate(LOG_COLUMNS)
        }
    )
    values = {name: _parse_field(name) for name in LOG_COLUMNS}

    def has_parse_error(columns: tuple[str, ...]) -> Column:
        return greatest(
            *(col(name).isNotNull() & values[name].isNull() for name in columns)
        )

    reason = (
        when(size("fields") != len(LOG_COLUMNS), "field_count")
        .when(values["step"].isNull(), "step")
        .when(has_parse_error(MONEY_COLUMNS), "money")
        .when(has_parse_error(FLAG_COLUMNS), "flag")
    )
    row_struct = struct(
        *(v.alias(name) for name, v in values.items()), reason.alias("reason")
    )
    # Expand the struct with a generator to block predicate pushdown. Otherwise the filters below
    # would split the line again for every field they reference.
    parsed_df = raw_fields_df.select(
        *FILE_LINES.names, "log_id", inline(array(row_struct))
    )
    return ValidationResult(
        parsed_df.filter(col("reason").isNull()).select("log_id", *LOG_COLUMNS),
        parsed_df.filter(col("reason").isNotNull()).select(*FILE_LINES.names, "reason"),
    )


def filter_csv_lines(lines: DataFrame) -> DataFrame:
    """Keep lines from ``*.csv`` files, excluding leftover files such as ``*.csv.tmp``."""
    return lines.filter(col("file_name").endswith(".csv"))


def _extract_data_lines(lines: DataFrame) -> DataFrame:
    text = col("line_text")
    lines = filter_csv_lines(lines)
    headers = lines.filter(col("line_no") == 1).select(
        "file_name", text.alias("header")
    )
    return (
        lines.join(
            prepare_lookup(number_rows(headers, ["file_name"], "file_no")),
            "file_name",
            "left",
        )
        .filter((text != "") & ~text.eqNullSafe(col("header")))
        .withColumn("log_id", col("file_no") * _MAX_LINES_PER_FILE + col("line_no"))
    )


def _parse_field(name: str) -> Column:
    text = col(name)
    if name in MONEY_COLUMNS:
        return parse_decimal(text)
    if name in FLAG_COLUMNS:
        return when(text == "0", 0).when(text == "1", 1)
    return parse_integer(text) if name == "step" else text
