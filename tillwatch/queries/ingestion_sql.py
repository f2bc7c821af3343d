"""The ingestion queries in DuckDB SQL."""

from tillwatch.queries.shared_sql import (
    BOOLEAN_FLAGS,
    DATED_LOG,
    SIMULATION_DAY,
    DETAIL_COLUMNS_SQL,
    LOG_COLUMNS_SQL,
    split_csv_line_sql,
    parse_double_sql,
    integer,
)
from tillwatch.schemas import LOG_COLUMNS, LOG_FIELDS, MONEY_COLUMNS, TEXT_COLUMNS

_RAW_COLUMNS = ", ".join(
    f"nullif(fields[{i}], '') AS {c}" for i, c in enumerate(LOG_COLUMNS, 1)
)
_TYPED_COLUMNS = ", ".join(
    f"{f.name}::{f.data_type.simpleString()} AS {f.name}" for f in LOG_FIELDS
)
_HAS_INVALID_MONEY = " OR ".join(
    f"{c} IS NOT NULL AND {parse_double_sql(c)} IS NULL" for c in MONEY_COLUMNS
)
_EMPTY_AS_NULL = ", ".join(f"nullif({name}, '') AS {name}" for name in TEXT_COLUMNS)
_VALIDATED_LINES = f"""(
    SELECT *, {_RAW_COLUMNS}, CASE WHEN len(fields) <> 11 THEN 'field_count'
        WHEN {integer("step")} IS NULL THEN 'step' WHEN {_HAS_INVALID_MONEY} THEN 'money'
        WHEN isfraud NOT IN ('0', '1') OR isflaggedfraud NOT IN ('0', '1') THEN 'flag' END AS reason
    FROM (
        SELECT *, {split_csv_line_sql("line_text")} AS fields FROM log_lines
        ANTI JOIN (FROM log_lines WHERE line_no = 1) USING (file_name, line_text)
        WHERE file_name LIKE '%.csv' AND line_text <> ''))"""

PARTITION_LOG_FILES = f"""
SELECT *, {SIMULATION_DAY} AS simulation_day
FROM (SELECT {_TYPED_COLUMNS} FROM {_VALIDATED_LINES} WHERE reason IS NULL)"""

LOG_LINE_REJECTS = f"""
SELECT file_name, line_no, line_text, reason FROM {_VALIDATED_LINES} WHERE reason IS NOT NULL"""

# Master rows excluding the id and lineage columns, whose values are implementation-defined.
INGESTED_ROWS = f"SELECT log_id, {DETAIL_COLUMNS_SQL}, {BOOLEAN_FLAGS}, ingest_date FROM {DATED_LOG}"

READ_DAY_SLICE = f"SELECT * FROM {DATED_LOG} WHERE step BETWEEN 193 AND 216"

READ_LATEST_SNAPSHOT = f"""
WITH newest AS (
    SELECT log_id, ingest_date, {LOG_COLUMNS_SQL} FROM {DATED_LOG}
    QUALIFY ingest_date = max(ingest_date) OVER ())
SELECT 'parquet' AS file_format, * FROM newest
UNION ALL SELECT 'csv', * REPLACE ({_EMPTY_AS_NULL}) FROM newest"""
