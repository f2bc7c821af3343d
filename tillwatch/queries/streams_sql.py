"""DuckDB SQL for the streaming results after all available input has been processed."""

from tillwatch.queries.drift_sql import DRIFT_HISTORY
from tillwatch.queries.models_sql import SCORE_REQUEST_BATCHES
from tillwatch.queries.reviews_sql import APPLY_LABEL_UPDATES
from tillwatch.queries.shared_sql import (
    CONFUSION_COUNTS,
    DATED_LOG,
    SIMULATION_DAY,
    metric_ratio_sql,
)

STREAM_DAILY_COUNTS = f"""
SELECT ingest_date, count(*) AS record_count, count(*) FILTER (isfraud <> 0) AS fraud_rows
FROM {DATED_LOG} GROUP BY ingest_date"""

# A day closes after the first batch with an event time at least six hours past the end of the day.
STREAM_CLOSE_DAYS = f"""
WITH arrivals AS MATERIALIZED (
    SELECT *, 24 * ({SIMULATION_DAY} + 1) + 6 + 1 AS closing_step,
        max(ingest_date) OVER (ORDER BY log_id) AS delivery
    FROM {DATED_LOG}),
deliveries AS (
    SELECT delivery, lag(max(step)) OVER (ORDER BY delivery) AS step_before
    FROM arrivals GROUP BY delivery),
judged AS (
    SELECT *, coalesce(step_before >= closing_step, false) AS is_late
    FROM arrivals JOIN deliveries USING (delivery))
SELECT ingest_date, closing_step <= (SELECT max(step) FROM arrivals) AS closed,
    count(*) FILTER (NOT is_late) AS record_count,
    count(*) FILTER (NOT is_late AND isfraud <> 0) AS fraud_rows,
    count(*) FILTER (is_late) AS late_rows,
    count(*) FILTER (is_late AND isfraud <> 0) AS late_frauds,
    count(*) AS total_rows, count(*) FILTER (isfraud <> 0) AS total_frauds
FROM judged GROUP BY ingest_date, closing_step"""

CLOSING_DELAY_PROFILE = f"""
WITH arrivals AS MATERIALIZED (
    SELECT isfraud, max(step) OVER (ORDER BY log_id) - 1 - 24 * ({SIMULATION_DAY} + 1)::BIGINT AS hours_late
    FROM {DATED_LOG} QUALIFY hours_late >= 0)
SELECT delay_hours, count(*) AS late_rows, count(*) FILTER (isfraud <> 0) AS late_frauds
FROM (SELECT DISTINCT hours_late AS delay_hours FROM arrivals)
JOIN arrivals ON hours_late >= delay_hours GROUP BY delay_hours"""

STREAM_DRIFT = DRIFT_HISTORY

STREAM_LABEL_METRICS = f"""
SELECT count(last_update_id) AS updated_predictions, count(actual_label) AS labeled_count,
    count(*) - labeled_count AS unlabeled_count, {CONFUSION_COUNTS},
    {metric_ratio_sql("tp + tn", "labeled_count")} AS accuracy,
    {metric_ratio_sql("tp", "tp + fp")} AS fraud_precision, {metric_ratio_sql("tp", "tp + fn")} AS fraud_recall
FROM ({APPLY_LABEL_UPDATES})"""

STREAM_SCORE_REQUESTS = f"""
SELECT request_id, if(count(record_no) = 0, 'refused', 'answered') AS status,
    count(predict_proba) AS scored_records, count(record_no) - scored_records AS rejected_records,
    count(*) FILTER (prediction = 1) AS predicted_frauds, max(predict_proba) AS max_proba
FROM (SELECT DISTINCT request_id FROM score_requests)
LEFT JOIN ({SCORE_REQUEST_BATCHES}) USING (request_id) GROUP BY request_id"""
