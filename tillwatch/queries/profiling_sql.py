"""DuckDB SQL for the profiling queries."""

from tillwatch.queries.shared_sql import CLEAN_TYPE, MONEY_COLUMNS_SQL
from tillwatch.schemas import DOUBLE, KNOWN_TYPES, LOG_FIELDS, MONEY_COLUMNS

_CLASS_LABEL = "(isfraud <> 0)::INTEGER"
_MONEY_VALUES = f"""(
    SELECT {_CLASS_LABEL} AS isfraud, column_name, x
    FROM transaction_log UNPIVOT (x FOR column_name IN ({MONEY_COLUMNS_SQL}))
    WHERE isfraud IS NOT NULL AND isfinite(x))"""
_SUMMARY_STATISTICS = """
    count(*) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
    max(x) AS max_value"""
_NUMERIC_COLUMNS = ["step", *MONEY_COLUMNS, "isfraud", "isflaggedfraud"]

NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, '{data_type.simpleString()}' AS data_type,
        count(*) AS total_rows,
        count(*) FILTER ({name} IS NULL OR {f"isnan({name})" if data_type == DOUBLE else "false"})
            AS missing_rows,
        total_rows - missing_rows AS present_rows
    FROM transaction_log""" for name, data_type, *_ in LOG_FIELDS)

CLASS_BALANCE = f"""
SELECT {_CLASS_LABEL} AS isfraud, count(*) AS row_count,
    100 * row_count / sum(row_count) OVER () AS class_percent
FROM transaction_log WHERE isfraud IS NOT NULL GROUP BY 1"""

TYPE_FRAUD_PROFILE = f"""
SELECT *, row_number() OVER (ORDER BY row_count DESC, type)::INTEGER AS count_rank,
    row_number() OVER (ORDER BY fraud_rate DESC NULLS LAST, type)::INTEGER AS rate_rank
FROM (
    SELECT {CLEAN_TYPE} AS type, count(*) AS row_count,
        count(*) FILTER (isfraud <> 0) AS fraud_rows,
        count(*) FILTER (isfraud = 0) AS legitimate_rows, avg({_CLASS_LABEL}) AS fraud_rate
    FROM transaction_log GROUP BY 1)
WHERE type IS NOT NULL"""

MONEY_SUMMARY_BY_CLASS = f"""
SELECT isfraud, column_name, {_SUMMARY_STATISTICS} FROM {_MONEY_VALUES} GROUP BY ALL"""

FRAUD_AMOUNT_BY_TYPE = f"""
SELECT type, {_SUMMARY_STATISTICS}
FROM (SELECT {CLEAN_TYPE} AS type, amount AS x FROM transaction_log WHERE isfraud <> 0)
WHERE isfinite(x) AND type IN ('TRANSFER', 'CASH_OUT') GROUP BY type"""

MONEY_HISTOGRAMS = f"""
WITH ranges AS (
    SELECT isfraud, column_name, if(min(x) = max(x), 0.5, 0) AS margin,
        min(x) - margin AS lo, max(x) + margin AS hi
    FROM {_MONEY_VALUES} GROUP BY isfraud, column_name),
counts AS (
    SELECT isfraud, column_name, least(floor(50 * (x - lo) / (hi - lo)), 49) AS bin_no,
        count(*) AS n
    FROM {_MONEY_VALUES} JOIN ranges USING (isfraud, column_name) GROUP BY ALL)
SELECT isfraud, column_name, bin_no::INTEGER AS bin_no, lo + bin_no * (hi - lo) / 50 AS bin_low,
    lo + (bin_no + 1) * (hi - lo) / 50 AS bin_high, coalesce(n, 0) AS value_count
FROM (SELECT *, unnest(range(50)) AS bin_no FROM ranges)
LEFT JOIN counts USING (isfraud, column_name, bin_no)"""

FRAUD_OVER_TIME = """
SELECT step, count(*) AS row_count, count(*) FILTER (isfraud <> 0) AS fraud_rows
FROM transaction_log WHERE step IS NOT NULL GROUP BY step"""

CORRELATION_MATRIX = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_rows,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM transaction_log WHERE isfinite({a}) AND isfinite({b})"""
    for a in _NUMERIC_COLUMNS
    for b in _NUMERIC_COLUMNS
)

FLAGGED_TRANSACTIONS = "SELECT * FROM transaction_log WHERE isflaggedfraud <> 0"

EXPLORATION_REPORT = f"""
WITH overall AS (
    SELECT 'all' AS subject, count(*)::DOUBLE AS "rows",
        count(*) FILTER (isflaggedfraud <> 0) AS flagged_rows, 100 * avg({_CLASS_LABEL}) AS fraud_percent
    FROM transaction_log),
per_type AS (
    SELECT subject, count(log_id)::DOUBLE AS "rows", 100 * avg({_CLASS_LABEL}) AS fraud_percent
    FROM (SELECT unnest({list(KNOWN_TYPES)}) AS subject)
    LEFT JOIN transaction_log ON subject = {CLEAN_TYPE} GROUP BY subject),
per_column AS (
    SELECT subject, avg(x) FILTER (isfraud = 1) AS fraud_mean,
        avg(x) FILTER (isfraud = 0) AS legitimate_mean,
        median(x) FILTER (isfraud = 1) AS fraud_median,
        median(x) FILTER (isfraud = 0) AS legitimate_median,
        nullif(corr(x, isfraud), 'NaN') AS label_correlation
    FROM (SELECT unnest({list(MONEY_COLUMNS)}) AS subject)
    LEFT JOIN {_MONEY_VALUES} ON subject = column_name GROUP BY subject)
SELECT 'missing' AS measure, column_name AS subject, missing_rows::DOUBLE AS figure
FROM ({NULL_PROFILE})
UNION ALL BY NAME
FROM overall UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE subject)))
UNION ALL BY NAME
FROM per_type UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE subject)))
UNION ALL BY NAME
FROM per_column UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE subject)))"""
