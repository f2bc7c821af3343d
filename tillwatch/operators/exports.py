"""Normalize CSV exports with per-file headers into one table that uses the alias column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    least,
    lit,
    posexplode,
    regexp_replace,
    struct,
    weekday,
    when,
)

from tillwatch.bounded import prepare_lookup
from tillwatch.functions.dates import parse_iso_date, written_hour
from tillwatch.functions.numbers import parse_decimal, parse_integer
from tillwatch.functions.text import split_csv_line, csv_unquoted, trim_to_null
from tillwatch.operators.validation import ValidationResult, split_by_reason
from tillwatch.schemas import (
    FLAG_COLUMNS,
    KNOWN_TYPES,
    LOG_COLUMNS,
    LOG_FIELDS,
    MONEY_COLUMNS,
    LogField,
)

EXPORT_COLUMNS = tuple(field.alias for field in LOG_FIELDS)
STRICT_RULES = ("amount_ok", "type_ok", "balances_ok")

# Alternative header names for export columns, matched case-insensitively.
HEADER_SYNONYMS = {
    "time_ind": ("time", "timestamp"),
    "transac_type": ("type", "transaction_type"),
    "src_acc": ("src_account", "src_account_id"),
    "dst_acc": ("dst_account", "dst_account_id"),
}

_MONEY_ALIASES = tuple(
    field.alias for field in LOG_FIELDS if field.name in MONEY_COLUMNS
)
_FLAG_ALIASES = tuple(field.alias for field in LOG_FIELDS if field.name in FLAG_COLUMNS)

# Some exporters prefix the transaction type with its enum name.
_TYPE_PREFIX = r"(?s)\A[A-Z_]+\.(?:.*\.)?"


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into trimmed string columns using the header of its source file."""
    fields_df = (
        lines_df.filter((col("line_no") > 1) & (col("line_text") != ""))
        .join(prepare_lookup(_get_header_positions(lines_df)), "file_name", "left")
        .withColumn("fields", split_csv_line(col("line_text")))
    )
    values = {
        name: trim_to_null(csv_unquoted(get("fields", name))) for name in EXPORT_COLUMNS
    }
    values["transac_type"] = regexp_replace(values["transac_type"], _TYPE_PREFIX, "")
    record = struct(*(value.alias(name) for name, value in values.items()))
    # The inline() generator keeps downstream filters from re-splitting the line for every value.
    return fields_df.select("file_name", "line_no", inline(array(record)))


def clean_exports(lines_df: DataFrame) -> DataFrame:
    """Run :func:`parse_export_lines` and parse money and flags as numbers, or null if invalid."""
    return parse_export_lines(lines_df).withColumns(
        {name: parse_decimal(col(name)) for name in _MONEY_ALIASES}
        | {name: parse_integer(col(name)) for name in _FLAG_ALIASES}
    )


def with_log_columns(df: DataFrame) -> DataFrame:
    """Conform canonical or aliased columns to the log schema, keeping all other columns.

    Each log column is read from its canonical name, falling back to its alias if that is missing,
    null or cannot be cast to the column's type. It is null if neither provides a value.
    """
    input_columns = {name.lower() for name in df.columns}

    def coalesce_field(field: LogField) -> Column:
        sources = [
            col(name) for name in (field.name, field.alias) if name in input_columns
        ]
        typed_sources = (
            source.try_cast(field.data_type) for source in sources or [lit(None)]
        )
        return coalesce(*typed_sources).alias(field.name)

    extra_columns = (
        name
        for name in df.columns
        if name.lower() not in (*LOG_COLUMNS, *EXPORT_COLUMNS)
    )
    return df.select(*extra_columns, *map(coalesce_field, LOG_FIELDS))


def with_strict_checks(parsed_df: DataFrame) -> DataFrame:
    """Add a non-null boolean per strict rule, plus ``is_valid``, which is true if all pass."""
    balances = [col(name) for name in _MONEY_ALIASES if name != "amount"]
    checks = (
        parse_decimal(col("amount")) > 0,
        col("transac_type").isin(*KNOWN_TYPES),
        least(
            *(
                balance.isNull() | parse_decimal(balance).isNotNull()
                for balance in balances
            )
        ),
    )
    rules = zip(STRICT_RULES, checks, strict=True)
    checked_df = parsed_df.withColumns(
        {rule: coalesce(check, lit(False)) for rule, check in rules}
    )
    return checked_df.withColumn("is_valid", least(*STRICT_RULES))


def split_exports_by_validity(checked_df: DataFrame) -> ValidationResult:
    """Split checked rows into valid and rejected rows, listing the failed rules for each reject."""
    failed_rules = concat_ws(",", *(when(~col(rule), rule) for rule in STRICT_RULES))
    return split_by_reason(checked_df, when(~col("is_valid"), failed_rules))


def with_time_features(df: DataFrame) -> DataFrame:
    """Add the hour and weekday (Monday is 0) as written in ``time_ind``, and a ``parsed`` flag."""
    raw_time = col("time_ind")
    day = parse_iso_date(raw_time)
    hour = written_hour(raw_time)
    return df.withColumns(
        {"hour_of_day": hour, "day_of_week": weekday(day), "parsed": day.isNotNull()}
    )


def _get_header_positions(lines_df: DataFrame) -> DataFrame:
    """Return the index of each export column per file, using the last matching header."""
    header = col("header")

    def get_column_index(name: str) -> Column:
        pattern = "|".join(
            [name, *(f"(?i:{synonym})" for synonym in HEADER_SYNONYMS.get(name, ()))]
        )
        is_match = header.rlike(rf"\A(?:{pattern})\z")
        return F.max(when(is_match, col("place"))).alias(name)

    return (
        lines_df.filter(col("line_no") == 1)
        .select(
            "file_name",
            posexplode(split_csv_line(col("line_text"))).alias("place", "header"),
        )
        .withColumn("header", trim_to_null(csv_unquoted(header)))
        .groupBy("file_name")
        .agg(*map(get_column_index, EXPORT_COLUMNS))
    )
