"""The master table queries in DuckDB SQL."""

from tillwatch.queries.shared_sql import (
    BOOLEAN_FLAGS,
    DATED_LOG,
    DETAIL_COLUMNS_SQL,
    NATURAL_KEY_SQL,
    LOG_COLUMNS_SQL,
    is_nan_sql,
)
from tillwatch.schemas import NATURAL_KEY

_NATURAL_KEY_JOIN_CONDITION = " AND ".join(
    f"l.{name} IS NOT DISTINCT FROM t.{name}" for name in NATURAL_KEY
)
_ROW_NUMBER = "row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC)"

RESOLVED_LOG = f"""(
    SELECT l.*, max(t.id) AS transaction_id, count(t.id) AS match_count
    FROM {DATED_LOG} l LEFT JOIN all_transactions t ON {_NATURAL_KEY_JOIN_CONDITION} GROUP BY ALL)"""

MASTER_TABLE_EXTRACT = f"""
SELECT {_ROW_NUMBER} AS row_no, * FROM all_transactions
WHERE created_at BETWEEN TIMESTAMPTZ '2025-10-27 00:00:00Z'
    AND TIMESTAMPTZ '2025-11-20 00:00:00Z'"""

LATEST_TRANSACTIONS = f"""
SELECT {_ROW_NUMBER}::INTEGER AS row_no, * FROM all_transactions QUALIFY row_no <= 5000"""

RESOLVE_TRANSACTION_IDS = f"""
SELECT log_id, ingest_date, transaction_id, match_count FROM {RESOLVED_LOG}"""

# The merged master table excluding ids, which are implementation-defined for inserted rows.
MERGED_ROWS = f"""
SELECT 'stored' AS origin, id AS source_id, {LOG_COLUMNS_SQL}, ingest_date FROM all_transactions
UNION ALL
SELECT 'added', log_id, {DETAIL_COLUMNS_SQL}, {BOOLEAN_FLAGS}, ingest_date FROM {RESOLVED_LOG}
WHERE match_count = 0 QUALIFY log_id = min(log_id) OVER (PARTITION BY {NATURAL_KEY_SQL})"""

MASTER_CONSTRAINT_CHECK = f"""
SELECT log_id, column_name, if(text IS NULL, 'missing', 'too_long') AS violation,
    length(text)::INTEGER AS text_length
FROM (SELECT log_id, COLUMNS(* EXCLUDE log_id)::VARCHAR FROM transaction_log)
UNPIVOT INCLUDE NULLS (text FOR column_name IN ({DETAIL_COLUMNS_SQL}))
WHERE text IS NULL OR length(text) > if(column_name = 'type', 50, 100)"""

PREDICTION_INTEGRITY_CHECK = f"""
SELECT id, 'no_transaction' AS violation, transaction_id, predict_proba FROM predictions
WHERE transaction_id NOT IN (SELECT id FROM all_transactions)
UNION ALL
SELECT id, 'probability_range', transaction_id, predict_proba FROM predictions
WHERE {is_nan_sql("predict_proba")} OR predict_proba < 0 OR predict_proba > 1"""

DELETE_TRANSACTIONS_CASCADE = """
SELECT * FROM predictions WHERE transaction_id IN (
    SELECT id FROM all_transactions WHERE ingest_date IS DISTINCT FROM DATE '2025-11-01')"""

DAILY_BATCH_SUMMARY = f"""
WITH logged AS (
    SELECT ingest_date, count(*) AS log_rows,
        count(DISTINCT ({NATURAL_KEY_SQL})) FILTER (match_count = 0) AS lookup_misses
    FROM {RESOLVED_LOG} GROUP BY ingest_date),
stored AS (
    SELECT ingest_date, count(DISTINCT t.id) AS stored_transactions,
        count(DISTINCT p.transaction_id) AS scored_transactions, count(p.id) AS stored_predictions
    FROM all_transactions t LEFT JOIN predictions p ON p.transaction_id = t.id
    WHERE ingest_date IS NOT NULL GROUP BY ingest_date)
SELECT ingest_date, coalesce(log_rows, 0) AS log_rows,
    coalesce(stored_transactions, 0) AS stored_transactions,
    coalesce(scored_transactions, 0) AS scored_transactions,
    coalesce(stored_predictions, 0) AS stored_predictions,
    coalesce(lookup_misses, 0) AS lookup_misses
FROM logged FULL JOIN stored USING (ingest_date)"""
