"""DuckDB SQL for the queries that score with the stored model."""

from tillwatch.queries.cleaning_sql import (
    CLEAN_EXPORT_ROWS,
    REQUEST_ELEMENTS,
    VALIDATE_REQUEST_RECORDS,
)
from tillwatch.queries.ledger_sql import RESOLVED_LOG
from tillwatch.queries.shared_sql import (
    CLEAN_TYPE,
    NATURAL_KEY_SQL,
    IS_KNOWN_OR_NULL_TYPE,
    grouped_auc_sql,
    model_scores_sql,
)
from tillwatch.schemas import LOG_FIELDS

_SCORED_LOG = model_scores_sql(
    f"FROM {RESOLVED_LOG} WHERE isfinite(amount) AND {IS_KNOWN_OR_NULL_TYPE}", "log_id"
)
_SCORED_RECORDS = model_scores_sql(
    f"FROM {REQUEST_ELEMENTS} ANTI JOIN ({VALIDATE_REQUEST_RECORDS}) USING (request_id, record_no)",
    "request_id, record_no",
)
_EXPORT_TO_LOG_COLUMNS = ", ".join(
    f"{field.alias} AS {field.name}" for field in LOG_FIELDS
)
_SCORED_EXPORTS = model_scores_sql(
    f"FROM (SELECT file_name, line_no, {_EXPORT_TO_LOG_COLUMNS} FROM ({CLEAN_EXPORT_ROWS}))"
    f" WHERE isfinite(amount) AND {IS_KNOWN_OR_NULL_TYPE}",
    "file_name, line_no",
)
_SCORED_MASTER = model_scores_sql(
    f"FROM all_transactions WHERE {IS_KNOWN_OR_NULL_TYPE}", "id"
)
_BASELINE_AUC = grouped_auc_sql(
    "run_id",
    f"SELECT 'bootstrap' AS run_id, isfraud AS label, probability AS score FROM {_SCORED_MASTER}",
)

# Predictions for the log. Final transaction ids are omitted: they are unspecified for new rows.
LOG_PREDICTIONS = f"""
SELECT log_id, ingest_date, transaction_id AS existing_id,
    match_count = 0 AND log_id = min(log_id) OVER (PARTITION BY {NATURAL_KEY_SQL}) AS inserted,
    probability AS predict_proba, probability >= 0.5 AS prediction, NULL::BOOLEAN AS actual_label
FROM {_SCORED_LOG}"""

DAILY_SCORING_REPORT = f"""
SELECT ingest_date, count(*) AS scored_rows, count(*) AS stored_predictions,
    count(DISTINCT ({NATURAL_KEY_SQL})) FILTER (match_count = 0) AS added_rows,
    count(*) FILTER (match_count = 0) AS lookup_misses
FROM {RESOLVED_LOG} WHERE isfinite(amount) AND {IS_KNOWN_OR_NULL_TYPE} GROUP BY ingest_date"""

SCORE_REQUEST_BATCHES = f"""
SELECT request_id, record_no, if(probability IS NULL, 'rejected', 'scored') AS status,
    {CLEAN_TYPE} AS type, amount, probability AS predict_proba,
    (probability >= 0.5)::INTEGER AS prediction
FROM (SELECT request_id, record_no FROM {REQUEST_ELEMENTS})
LEFT JOIN {_SCORED_RECORDS} USING (request_id, record_no)"""

SCORE_EXPORT_ROWS = f"""
SELECT file_name, line_no, amount, probability AS predict_proba, probability >= 0.5 AS prediction
FROM {_SCORED_EXPORTS}"""

BOOTSTRAP_BASELINE_AUC = f"""
SELECT 'bootstrap' AS run_id, coalesce(max(fraud_rows + legitimate_rows), 0) AS labeled_rows,
    coalesce(max(fraud_rows), 0) AS fraud_rows, max(auc) AS val_auc
FROM {_BASELINE_AUC}"""
