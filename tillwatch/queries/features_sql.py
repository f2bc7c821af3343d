"""The feature and training-set queries in DuckDB SQL."""

from tillwatch.queries.shared_sql import (
    AUDIT_ROWS,
    CLEAN_TYPE,
    SIMULATION_DAY,
    DETAIL_COLUMNS_SQL,
    NEWEST_FIRST,
    IS_KNOWN_OR_NULL_TYPE,
)
from tillwatch.schemas import KNOWN_TYPES, MONEY_COLUMNS

_ONE_HOT_COLUMNS = {f"type_{name.lower()}": name for name in KNOWN_TYPES[1:]}


def _standardize_sql(name: str) -> str:
    x = f"if(isfinite({name}), {name}, NULL)"
    return f"({x} - avg({x}) OVER ()) / coalesce(nullif(stddev_pop({x}) OVER (), 0), 1) AS {name}"


_FEATURES = ", ".join(
    [*map(_standardize_sql, MONEY_COLUMNS)]
    + [
        f"({CLEAN_TYPE} IS NOT DISTINCT FROM '{t}')::INTEGER AS {c}"
        for c, t in _ONE_HOT_COLUMNS.items()
    ]
)
_SQUARED_DISTANCE = " + ".join(
    f"pow(coalesce(a.{c}, 0) - coalesce(b.{c}, 0), 2)"
    for c in (*MONEY_COLUMNS, *_ONE_HOT_COLUMNS)
)
_MONEY_SCALING_CASES = " ".join(
    f"WHEN '{c}' THEN (if(isfinite({c}), {c}, NULL) - center) / if(spread = 0, 1, spread)"
    for c in MONEY_COLUMNS
)

FRAUD_FIRST_TRAINING_SET = f"""
SELECT row_number() OVER (ORDER BY prediction DESC, {NEWEST_FIRST})::INTEGER AS row_no, id,
    {DETAIL_COLUMNS_SQL}, isflaggedfraud, ingest_date, coalesce(actual_label, prediction)::INTEGER AS isfraud,
    if(actual_label IS NULL, 'model', 'review') AS label_source
FROM {AUDIT_ROWS} QUALIFY row_no <= 20000"""

TRAINING_COMPOSITION = f"""
SELECT source, count(label) AS labeled_rows, count(*) FILTER (label) AS fraud_rows,
    count(*) FILTER (NOT label) AS legitimate_rows, count(DISTINCT label)::INTEGER AS class_count,
    max(ingest_date)::VARCHAR AS training_date,
    labeled_rows > 0 AND (source = 'predictions' OR NOT EXISTS {AUDIT_ROWS}) AS chosen
FROM (VALUES ('predictions'), ('master')) AS sources(source)
LEFT JOIN (
    SELECT 'predictions' AS source, coalesce(actual_label, prediction) AS label, ingest_date
    FROM {AUDIT_ROWS}
    UNION ALL SELECT 'master', isfraud, ingest_date FROM all_transactions WHERE isfraud IS NOT NULL
) USING (source) GROUP BY source"""

FIT_FEATURE_MATRIX = (
    f"SELECT id, {_FEATURES} FROM all_transactions WHERE {IS_KNOWN_OR_NULL_TYPE}"
)

LABELED_FEATURES = f"""
SELECT id, isfraud, {_FEATURES} FROM all_transactions WHERE {IS_KNOWN_OR_NULL_TYPE} AND isfraud IS NOT NULL"""

ENCODE_LEARNED_VOCABULARY = f"""
WITH indicators AS (
    SELECT name, row_number() OVER (ORDER BY name)::INTEGER - 2 AS hot_index
    FROM (SELECT DISTINCT {CLEAN_TYPE} AS name FROM all_transactions)
    WHERE name IS NOT NULL QUALIFY hot_index >= 0)
SELECT log_id, (SELECT count(*)::INTEGER FROM indicators) AS indicator_count, hot_index,
    'type_' || name AS hot_name
FROM transaction_log LEFT JOIN indicators ON name = {CLEAN_TYPE}"""

APPLY_STORED_FEATURES = f"""
SELECT log_id, list(CASE feature_name {_MONEY_SCALING_CASES} WHEN 'type_' || {CLEAN_TYPE} THEN 1 ELSE 0 END
    ORDER BY feature_no) AS features
FROM transaction_log, model_features WHERE {IS_KNOWN_OR_NULL_TYPE} GROUP BY log_id"""

FIRST_ROWS_PER_DAY = f"""
SELECT {SIMULATION_DAY} AS simulation_day,
    row_number() OVER (PARTITION BY simulation_day ORDER BY log_id)::INTEGER AS row_no, *
FROM transaction_log WHERE step IS NOT NULL QUALIFY row_no <= 2000"""

MINORITY_NEIGHBOURS = f"""
WITH minority AS MATERIALIZED (
    FROM ({LABELED_FEATURES}) QUALIFY isfraud = (avg(isfraud::INTEGER) OVER () <= 0.5))
SELECT id,
    row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id)::INTEGER AS neighbour_rank,
    neighbour_id, distance
FROM (
    SELECT a.id, b.id AS neighbour_id, sqrt({_SQUARED_DISTANCE}) AS distance
    FROM minority a JOIN minority b ON a.id <> b.id)
QUALIFY neighbour_rank <= 5"""
