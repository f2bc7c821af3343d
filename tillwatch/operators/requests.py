"""Unpack and validate JSON scoring batches of the form ``{"new_data": [record, ...]}``.

Request bodies are parsed into Spark's VARIANT type, which preserves each value's JSON type and any
extra fields. An invalid value therefore does not affect other fields or records in the batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    get,
    inline,
    isnull,
    lit,
    posexplode_outer,
    size,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tillwatch.functions.dates import parse_iso_date
from tillwatch.functions.nesting import limit_json_depth
from tillwatch.functions.numbers import parse_decimal, integral_or_null
from tillwatch.functions.text import is_unknown_type
from tillwatch.schemas import DOUBLE, INT, LOG_FIELDS, STRING, LogField

# Expected value type for each declared record field.
RECORD_FIELDS = {
    **{f.spelling: "integer" for f in LOG_FIELDS if f.data_type == INT},
    **{
        n: "number"
        for f in LOG_FIELDS
        if f.data_type == DOUBLE
        for n in (f.spelling, f.alias)
    },
    **{
        n: "string"
        for f in LOG_FIELDS
        if f.data_type == STRING
        for n in (f.spelling, f.alias)
    },
    "source_file": "string",
    "ingest_date": "date",
    "created_at": "time",
}

# A request body with no batch is stored verbatim in a single row with this record number.
WHOLE_BODY_RECORD_NO = 0

_READ_FIELDS = {
    f.alias: "integer" for f in LOG_FIELDS if f.data_type == INT
} | RECORD_FIELDS


def unpack_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and explode each batch into one row per element.

    Returns ``request_id``; the 1-based ``record_no``; the element's JSON text as ``record``;
    ``is_object``; the log columns, resolved from both naming conventions; and ``problems``, an
    array of ``field_name`` and ``problem`` structs that is empty for a valid record.

    Duplicate keys resolve to the last value, as in most JSON parsers, whether or not the session
    allows them in Spark's parser. That parser is limited to about 1,000 levels of nesting; deeper
    bodies are still parsed, with their most deeply nested values kept as text.
    """
    # The parser ignores text after the first JSON value. Append a sentinel that the body cannot
    # forge: the whole body was consumed only if the parser reaches it.
    sentinel = xxhash64("body").cast("string")

    def parse_body(body: Column) -> Column:
        wrapped = concat(lit("["), body, lit(","), sentinel, lit("]"))
        return try_parse_json(wrapped).try_cast("array<variant>")

    # Only bodies that failed to parse leave the JVM for the Python fallback.
    unparsed_body = when(isnull("bodies"), col("body"))
    is_fully_parsed = get("bodies", 1).try_cast("string") == sentinel
    batch = try_variant_get(get("bodies", 0), "$.new_data", "array<variant>")
    exploded_df = (
        requests.dropDuplicates(["request_id"])
        .withColumn("bodies", parse_body(col("body")))
        .withColumn(
            "bodies", coalesce("bodies", parse_body(limit_json_depth(unparsed_body)))
        )
        .withColumn("batch", when(is_fully_parsed, batch))
        .withColumn(
            "refused_body", when(size("batch") > 0, None).otherwise(col("body"))
        )
        .select(
            "request_id",
            "refused_body",
            posexplode_outer("batch").alias("place", "record"),
        )
    )
    # Casting to string treats JSON numbers and numeric strings alike, and JSON null as missing.
    string_schema = (
        "struct<" + ", ".join(f"{name}: string" for name in _READ_FIELDS) + ">"
    )
    raw_fields_df = exploded_df.withColumn(
        "given", col("record").try_cast(string_schema)
    )
    typed_cols = (
        _get_typed_value(name, kind).alias(name) for name, kind in _READ_FIELDS.items()
    )
    typed_df = raw_fields_df.withColumn("fitting", struct(*typed_cols))
    row_struct = struct(
        col("given").isNotNull().alias("is_object"),
        *(_resolve_log_column(field).alias(field.name) for field in LOG_FIELDS),
        _build_validation_errors().alias("problems"),
    )
    # The generator blocks predicate pushdown, which would reparse the record for every field.
    return typed_df.select(
        "request_id",
        coalesce(col("place") + 1, lit(WHOLE_BODY_RECORD_NO)).alias("record_no"),
        coalesce(to_json("record"), "refused_body").alias("record"),
        inline(array(row_struct)),
    )


def is_valid_record() -> Column:
    """Return a predicate matching the rows of :func:`unpack_requests` that can be scored."""
    return size("problems") == 0


def list_validation_errors(records: DataFrame) -> DataFrame:
    """Return one row per validation error in the unpacked requests."""
    return records.select("request_id", "record_no", inline("problems"))


def summarize_requests(scored_records: DataFrame) -> DataFrame:
    """Return the status, record counts and maximum fraud probability for each request."""
    is_record = col("record_no") != WHOLE_BODY_RECORD_NO
    return scored_records.groupBy("request_id").agg(
        when(bool_or(is_record), "answered").otherwise("refused").alias("status"),
        count_if(is_valid_record()).alias("scored_records"),
        count_if(is_record & ~is_valid_record()).alias("rejected_records"),
        count_if(col("prediction") == 1).alias("predicted_frauds"),
        F.max("predict_proba").alias("max_proba"),
    )


def _get_typed_value(name: str, kind: str) -> Column:
    """Return a field's typed value, or null if it is missing or has the wrong type."""
    text = col(f"given.{name}")
    if kind == "number":
        return parse_decimal(text)
    if kind == "integer":
        return integral_or_null(parse_decimal(text))
    if kind == "string":
        # Strings are the only JSON values that can be cast to binary.
        return try_variant_get("record", f"$.{name}", "binary").cast("string")
    return parse_iso_date(text, allow_time=kind == "time")


def _resolve_log_column(field: LogField) -> Column:
    """Read a field by its primary name if present, otherwise by its alias."""
    primary = col(f"given.{field.spelling}")
    is_present = primary != "" if field.name == "type" else primary.isNotNull()
    value = when(is_present, col(f"fitting.{field.spelling}"))
    return value.otherwise(col(f"fitting.{field.alias}")).try_cast(field.data_type)


def _build_validation_errors() -> Column:
    def error_when(condition: Column, field_name: str, error_code: str) -> Column:
        error_sql = (
            f"named_struct('field_name', '{field_name}', 'problem', '{error_code}')"
        )
        return when(condition, expr(error_sql))

    def has_type_mismatch(name: str) -> Column:
        return expr(f"given.{name} IS NOT NULL AND fitting.{name} IS NULL")

    in_batch = col("place").isNotNull()
    is_object = col("given").isNotNull()
    type_field = next(field for field in LOG_FIELDS if field.name == "type")
    return array_compact(
        array(
            error_when(~in_batch, "body", "malformed"),
            error_when(in_batch & ~is_object, "record", "malformed"),
            error_when(is_object & col("given.amount").isNull(), "amount", "missing"),
            *(
                error_when(has_type_mismatch(name), name, "wrong_kind")
                for name in RECORD_FIELDS
            ),
            error_when(
                is_unknown_type(_resolve_log_column(type_field)), "type", "unknown_type"
            ),
        )
    )
