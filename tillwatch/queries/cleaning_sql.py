"""The cleaning queries in DuckDB SQL."""

from tillwatch.operators.requests import RECORD_FIELDS
from tillwatch.queries.shared_sql import (
    CLEAN_TYPE,
    LOG_COLUMNS_SQL,
    IS_KNOWN_OR_NULL_TYPE,
    split_csv_line_sql,
    parse_double_sql,
    integer,
    trim_to_null_sql,
)
from tillwatch.schemas import DOUBLE, INT, KNOWN_TYPES, LOG_FIELDS, STRING, LogField

_BALANCE_COLUMNS = ("src_bal", "src_new_bal", "dst_bal", "dst_new_bal")
_HOUR_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_ISO_DATE = r"\d{4}-\d\d-\d\d"
_ISO_TIMESTAMP = (
    rf"{_ISO_DATE}([T ]{_HOUR_MINUTE}(:[0-5]\d(\.\d+)?)?(Z|[+-]{_HOUR_MINUTE})?)?"
)


def _parse_date(text: str, pattern: str) -> str:
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast(left({text}, 10) AS DATE), NULL)"


def _field_text(name: str) -> str:
    return f"json_extract_string(record, '$.{name}')"


def _typed_field(name: str, field_type: str) -> str:
    text = _field_text(name)
    number = parse_double_sql(text)
    return {
        "number": number,
        "integer": f"if({number} = floor({number}), {number}, NULL)",
        "string": f"if(json_type(record, '$.{name}') = 'VARCHAR', {text}, NULL)",
        "date": _parse_date(text, _ISO_DATE),
        "time": _parse_date(text, _ISO_TIMESTAMP),
    }[field_type]


def _resolve_log_column(field: LogField) -> str:
    field_type = {DOUBLE: "number", INT: "integer", STRING: "string"}[field.data_type]
    is_present = _field_text(field.spelling) + (
        " <> ''" if field.name == "type" else " IS NOT NULL"
    )
    value = f"if({is_present}, {_typed_field(field.spelling, field_type)}, {_typed_field(field.alias, field_type)})"
    return f"try_cast({value} AS {field.data_type.simpleString()}) AS {field.name}"


_COLUMNS_BY_HEADER = ", ".join(
    trim_to_null_sql(
        f"fields[len(headers) + 1 - list_position(list_reverse(headers), '{field.alias}')]"
    )
    + f" AS {field.alias}"
    for field in LOG_FIELDS
)
_EXPORT_TEXTS = rf"""(
    WITH files AS (
        SELECT file_name, [CASE
            WHEN lower(h) IN ('time', 'timestamp') THEN 'time_ind'
            WHEN lower(h) IN ('type', 'transaction_type') THEN 'transac_type'
            WHEN lower(h) IN ('src_account', 'src_account_id') THEN 'src_acc'
            WHEN lower(h) IN ('dst_account', 'dst_account_id') THEN 'dst_acc' ELSE h END
            FOR h IN [{trim_to_null_sql("g")} FOR g IN {split_csv_line_sql("line_text")}]] AS headers
        FROM export_lines WHERE line_no = 1),
    data_lines AS (
        SELECT *, {split_csv_line_sql("line_text")} AS fields FROM export_lines
        WHERE line_no > 1 AND line_text <> '')
    SELECT * REPLACE (if(regexp_matches(transac_type, '^[A-Z_]+\.'),
        split_part(transac_type, '.', -1), transac_type) AS transac_type)
    FROM (SELECT file_name, line_no, {_COLUMNS_BY_HEADER}
        FROM data_lines LEFT JOIN files USING (file_name)))"""
_NUMERIC_CASTS = ", ".join(
    [f"{parse_double_sql(name)} AS {name}" for name in ("amount", *_BALANCE_COLUMNS)]
    + [f"{integer(name)} AS {name}" for name in ("is_fraud", "is_flagged_fraud")]
)
_BALANCES_OK = " AND ".join(
    f"({c} IS NULL OR {parse_double_sql(c)} IS NOT NULL)" for c in _BALANCE_COLUMNS
)
_BATCHES = """(
    SELECT DISTINCT request_id,
        json_extract(if(json_valid(body), body, '{}'), '$.new_data[*]') AS records
    FROM score_requests)"""
_TYPE_MISMATCHES = " ".join(
    f"UNION ALL SELECT request_id, record_no, '{name}', 'wrong_kind' FROM elements"
    f" WHERE {_field_text(name)} IS NOT NULL AND {_typed_field(name, field_type)} IS NULL"
    for name, field_type in RECORD_FIELDS.items()
)

REQUEST_ELEMENTS = f"""(
    SELECT *, json_type(record) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
        {", ".join(map(_resolve_log_column, LOG_FIELDS))}
    FROM (
        SELECT request_id, generate_subscripts(records, 1)::INTEGER AS record_no,
            unnest(records) AS record
        FROM {_BATCHES}))"""

CLEAN_EXPORT_ROWS = f"SELECT * REPLACE ({_NUMERIC_CASTS}) FROM {_EXPORT_TEXTS}"

VALIDATE_EXPORT_ROWS = f"""
SELECT file_name, line_no, coalesce({parse_double_sql("amount")} > 0, false) AS amount_ok,
    coalesce(transac_type IN {KNOWN_TYPES}, false) AS type_ok, {_BALANCES_OK} AS balances_ok,
    amount_ok AND type_ok AND balances_ok AS is_valid
FROM {_EXPORT_TEXTS}"""

EXPORT_TIME_FEATURES = f"""
SELECT file_name, line_no, amount, src_acc, dst_acc,
    if(written IS NULL, NULL, coalesce(try_cast(time_ind[12:13] AS INTEGER), 0)) AS hour_of_day,
    (isodow(written) - 1)::INTEGER AS day_of_week, written IS NOT NULL AS parsed
FROM (SELECT *, {_parse_date("time_ind", _ISO_TIMESTAMP)} AS written FROM ({CLEAN_EXPORT_ROWS}))"""

FLATTEN_REQUEST_RECORDS = f"""
SELECT request_id, record_no, {LOG_COLUMNS_SQL} FROM {REQUEST_ELEMENTS} WHERE is_object"""

VALIDATE_REQUEST_RECORDS = f"""
WITH elements AS MATERIALIZED {REQUEST_ELEMENTS}
SELECT request_id, 0 AS record_no, 'body' AS field_name, 'malformed' AS problem
FROM {_BATCHES} WHERE len(records) = 0
UNION ALL SELECT request_id, record_no, 'record', 'malformed' FROM elements WHERE NOT is_object
UNION ALL SELECT request_id, record_no, 'amount', 'missing' FROM elements
WHERE is_object AND {_field_text("amount")} IS NULL
UNION ALL SELECT request_id, record_no, 'type', 'unknown_type' FROM elements WHERE NOT {IS_KNOWN_OR_NULL_TYPE}
{_TYPE_MISMATCHES}"""

NORMALIZE_TYPES = f"""
SELECT log_id, type AS raw_type, {CLEAN_TYPE} AS type,
    CASE WHEN {CLEAN_TYPE} IS NULL THEN 'blank' WHEN {IS_KNOWN_OR_NULL_TYPE} THEN 'known' ELSE 'unknown' END
        AS status
FROM transaction_log"""
