"""The audit queries in DuckDB SQL."""

from tillwatch.queries.models_sql import LOG_PREDICTIONS
from tillwatch.queries.reviews_sql import APPLY_LABEL_UPDATES
from tillwatch.queries.shared_sql import (
    AUDIT_ROWS,
    CONFUSION_COUNTS,
    DATED_LOG,
    DETAIL_COLUMNS_SQL,
    LOG_COLUMNS_SQL,
    NEWEST_FIRST,
    is_nan_sql,
    metric_ratio_sql,
)
from tillwatch.schemas import MONEY_COLUMNS

_PREDICTION_COLUMNS = (
    "id, transaction_id, prediction, actual_label, predict_proba, prediction_time"
)
_TRANSACTION_SUMMARY_COLUMNS = "type, amount, nameorig, namedest"
_SUSPICIOUS_FIRST = f"{is_nan_sql('predict_proba')}, predict_proba DESC, {NEWEST_FIRST}"
_ROW_NUMBER = f"row_number() OVER (ORDER BY {NEWEST_FIRST})"
RISK_EXPRESSIONS = f"""
    coalesce(newbalanceorig = 0 AND oldbalanceorg > 0 AND NOT {is_nan_sql("oldbalanceorg")}, false)
        AS account_emptied,
    coalesce(amount > 100000 AND NOT {is_nan_sql("amount")}, false) AS large_amount,
    coalesce(type IN ('TRANSFER', 'CASH_OUT'), false) AS risky_type,
    coalesce(isflaggedfraud, false) AS source_flagged,
    CASE WHEN {is_nan_sql("predict_proba")} OR predict_proba < 0.5 THEN 'low'
        WHEN predict_proba < 0.7 THEN 'medium' ELSE 'high' END AS risk_band"""
_FINITE_OR_NULL_COLUMNS = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}"
    for name in ("predict_proba", *MONEY_COLUMNS)
)

AUDIT_VIEW = f"SELECT * FROM {AUDIT_ROWS}"

REVIEW_QUEUE = f"""
SELECT row_number() OVER (ORDER BY {_SUSPICIOUS_FIRST})::INTEGER AS queue_rank, original_index,
    id, transaction_id, predict_proba, prediction_time, {DETAIL_COLUMNS_SQL}, {RISK_EXPRESSIONS}
FROM (SELECT *, {_ROW_NUMBER} AS original_index FROM {AUDIT_ROWS} WHERE prediction)
WHERE actual_label IS NULL QUALIFY queue_rank <= 50"""

AUDIT_DASHBOARD = f"""
SELECT count(*) AS total_predictions, count(actual_label) AS labeled_count,
    total_predictions - labeled_count AS unlabeled_count,
    count(*) FILTER (prediction) AS predicted_frauds, {CONFUSION_COUNTS},
    {metric_ratio_sql("tp + tn", "labeled_count")} AS accuracy,
    {metric_ratio_sql("tp", "tp + fp")} AS fraud_precision, {metric_ratio_sql("tp", "tp + fn")} AS fraud_recall,
    {metric_ratio_sql("2 * tp", "2 * tp + fp + fn")} AS fraud_f1,
    (SELECT count(*) FROM all_transactions) AS total_transactions
FROM {AUDIT_ROWS} HAVING count(*) > 0"""

AUDIT_JSON_EXPORT = f"""
SELECT * EXCLUDE (ingest_date, transaction_created_at) REPLACE ({_FINITE_OR_NULL_COLUMNS}) FROM {AUDIT_ROWS}"""

PREDICTED_FRAUD_LIST = f"""
SELECT {_ROW_NUMBER} AS display_index, id, transaction_id, type, nameorig, namedest,
    if(isfinite(amount), printf('$%.2f', amount), NULL) AS amount_text,
    if(isfinite(predict_proba), printf('%.2f', predict_proba), NULL) AS probability_text,
    if(isfinite(predict_proba), printf('%.1f%%', predict_proba * 100), NULL) AS percent_text,
    CASE actual_label WHEN true THEN 'Fraud' WHEN false THEN 'Legit' ELSE 'Pending' END
        AS label_status
FROM {AUDIT_ROWS} WHERE prediction"""

PENDING_NON_FRAUD_LIST = f"""
SELECT {_ROW_NUMBER} AS display_index, id, transaction_id, predict_proba, prediction_time, {DETAIL_COLUMNS_SQL}
FROM {AUDIT_ROWS} WHERE NOT prediction AND actual_label IS NULL"""

FALSE_CASES = f"""
SELECT if(prediction, 'false_positive', 'false_negative') AS error_kind,
    row_number() OVER (PARTITION BY prediction ORDER BY {is_nan_sql("predict_proba")},
        if(prediction, -predict_proba, predict_proba), {NEWEST_FIRST})::INTEGER AS case_rank,
    id, transaction_id, predict_proba, prediction_time, {_TRANSACTION_SUMMARY_COLUMNS}
FROM {AUDIT_ROWS} WHERE prediction <> actual_label QUALIFY case_rank <= 50"""

TOP_UNLABELED = f"""
SELECT row_number() OVER (ORDER BY {_SUSPICIOUS_FIRST})::INTEGER AS case_rank,
    id, transaction_id, prediction, predict_proba, prediction_time, {_TRANSACTION_SUMMARY_COLUMNS}
FROM {AUDIT_ROWS} WHERE actual_label IS NULL QUALIFY case_rank <= 20"""

AUDIT_PAGES = f"""
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY {NEWEST_FIRST}) AS row_no,
    count(*) OVER (PARTITION BY list_name) AS total, ceil(total / 20)::BIGINT AS pages,
    {_PREDICTION_COLUMNS}, {_TRANSACTION_SUMMARY_COLUMNS}
FROM (
    SELECT 'all' AS list_name, * FROM {AUDIT_ROWS}
    UNION ALL SELECT if(prediction, 'fraud', 'non_fraud'), * FROM {AUDIT_ROWS}
    UNION ALL SELECT 'unlabeled', * FROM {AUDIT_ROWS} WHERE actual_label IS NULL)
QUALIFY row_no BETWEEN 41 AND 60"""

LOOKUP_BY_EITHER_ID = f"""
WITH wanted AS (
    SELECT prediction_id AS lookup_id FROM label_updates
    UNION SELECT transaction_id FROM label_updates),
matches AS (
    SELECT id AS lookup_id, * FROM {AUDIT_ROWS}
    UNION ALL SELECT transaction_id, * FROM {AUDIT_ROWS})
SELECT lookup_id, CASE WHEN id IS NULL THEN 'none' WHEN id = lookup_id THEN 'prediction'
    ELSE 'transaction' END AS matched_on, {_PREDICTION_COLUMNS}, {_TRANSACTION_SUMMARY_COLUMNS}
FROM wanted LEFT JOIN matches USING (lookup_id) WHERE lookup_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY {NEWEST_FIRST}) = 1"""

REVIEWED_OUTCOME_FEED = f"""
SELECT {_ROW_NUMBER} AS row_no, if(prediction = actual_label, 'correct', 'incorrect') AS source,
    id, transaction_id, prediction, actual_label,
    if(prediction = actual_label, NULL, predict_proba) AS predict_proba, prediction_time,
    struct_pack(id := transaction_id, {DETAIL_COLUMNS_SQL}, created_at := transaction_created_at)
        AS transaction_data
FROM {AUDIT_ROWS} WHERE actual_label IS NOT NULL"""

REVIEWED_PREDICTIONS = f"""
SELECT {_ROW_NUMBER} AS row_no, {_PREDICTION_COLUMNS}, {LOG_COLUMNS_SQL} FROM {AUDIT_ROWS} WHERE actual_label IS NOT NULL"""

MISCLASSIFIED_PREDICTIONS = f"""
SELECT {_ROW_NUMBER} AS row_no, {_PREDICTION_COLUMNS}, {LOG_COLUMNS_SQL}
FROM {AUDIT_ROWS} WHERE actual_label <> prediction"""

RISK_INDICATORS = f"SELECT id, transaction_id, {RISK_EXPRESSIONS} FROM {AUDIT_ROWS}"

PREDICTION_STATS = """
SELECT list_name, count(id) AS total_predictions, count(actual_label) AS labeled_predictions,
    total_predictions - labeled_predictions AS unlabeled_predictions,
    avg((prediction = actual_label)::INTEGER) AS accuracy,
    (SELECT count(*) FROM all_transactions) AS total_transactions
FROM (VALUES ('all', true), ('all', false), ('fraud', true), ('non_fraud', false))
    AS lists(list_name, prediction)
LEFT JOIN predictions USING (prediction) GROUP BY list_name"""

REFRESH_AUDIT_LISTS = f"""
WITH merged AS (
    SELECT 'stored' AS origin, p.id AS source_id, prediction, actual_label, predict_proba,
        type, amount, nameorig, namedest, prediction_time
    FROM ({APPLY_LABEL_UPDATES}) p JOIN all_transactions t ON t.id = p.transaction_id
    UNION ALL
    SELECT 'new', log_id, prediction, actual_label, predict_proba,
        type, amount, nameorig, namedest, NULL
    FROM ({LOG_PREDICTIONS}) JOIN transaction_log USING (log_id)
    WHERE ingest_date = (SELECT max(ingest_date) FROM {DATED_LOG})),
listed AS (
    SELECT * EXCLUDE prediction_time, row_number() OVER (
        PARTITION BY prediction ORDER BY origin, prediction_time DESC, source_id DESC
    ) AS display_index
    FROM merged),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY prediction, actual_label
        ORDER BY {is_nan_sql("predict_proba")}, predict_proba DESC, display_index) AS place
    FROM listed)
SELECT * EXCLUDE place,
    if(prediction AND actual_label IS NULL AND place <= 50, place, NULL)::INTEGER AS queue_rank
FROM ranked"""
