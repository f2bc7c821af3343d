"""DuckDB SQL that derives the final state of the published tables from the input tables."""

from tillwatch.queries.audit_sql import AUDIT_VIEW
from tillwatch.queries.shared_sql import AUDIT_ROWS, NATURAL_KEY_SQL, NEWEST_FIRST

PUBLISH_AUDIT_TABLES = f"""
WITH remaining AS (
    FROM all_transactions WHERE ingest_date IS DISTINCT FROM DATE '2025-10-23'
    QUALIFY ingest_date IS DISTINCT FROM DATE '2025-11-01'
        OR id = max(id) OVER (PARTITION BY {NATURAL_KEY_SQL}))
SELECT t.id, ingest_date, type, amount, nameorig, namedest,
    count(p.id) OVER (PARTITION BY t.id) AS prediction_count, p.id AS prediction_id,
    prediction, actual_label, predict_proba
FROM remaining t LEFT JOIN predictions p ON p.transaction_id = t.id
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY prediction_time DESC, p.id DESC) = 1"""

PUBLISHED_AUDIT_VIEW = AUDIT_VIEW

LOOKUP_LATEST_REQUESTS = f"""
WITH named AS (
    SELECT DISTINCT unnest([prediction_id, transaction_id]) AS lookup_id
    FROM (FROM label_updates ORDER BY update_id DESC LIMIT 20))
SELECT *, CASE lookup_id WHEN id THEN 'prediction' WHEN transaction_id THEN 'transaction'
    ELSE 'none' END AS matched_on
FROM named LEFT JOIN {AUDIT_ROWS} ON lookup_id IN (id, transaction_id)
WHERE lookup_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY {NEWEST_FIRST}) = 1"""
