"""DuckDB SQL for the label queries."""

from tillwatch.queries.shared_sql import MONEY_COLUMNS_SQL

_PARSED_REQUESTS = r"""(
    SELECT DISTINCT update_id, route, prediction_id, label_text, CASE
        WHEN label_text IN ('1', 'true') OR route = 'form' AND label_text = 'True' THEN true
        WHEN label_text IN ('0', 'false') OR route = 'form' AND label_text = 'False' THEN false
        WHEN route <> 'api' OR NOT json_valid(label_text) THEN NULL
        WHEN regexp_full_match(label_text, '-?\d+') THEN label_text::DOUBLE <> 0
        WHEN label_text LIKE '"%"' THEN lower(json_extract_string(label_text, '$')) IN ('1', 'true')
        END AS parsed_label
    FROM label_updates WHERE route IN ('form', 'api', 'edit'))"""

APPLY_LABEL_UPDATES = f"""
SELECT p.* REPLACE (coalesce(parsed_label, actual_label) AS actual_label),
    update_id AS last_update_id
FROM predictions p
LEFT JOIN {_PARSED_REQUESTS} r ON r.prediction_id = p.id AND parsed_label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY update_id DESC) = 1"""

LABEL_UPDATE_OUTCOMES = f"""
SELECT update_id, route, prediction_id, parsed_label, CASE
    WHEN prediction_id IS NULL THEN 'invalid'
    WHEN route = 'edit' AND coalesce(label_text, 'null') = 'null' THEN 'no_change'
    WHEN parsed_label IS NULL THEN 'invalid'
    WHEN prediction_id NOT IN (SELECT id FROM predictions) THEN 'not_found'
    WHEN count(parsed_label) OVER (PARTITION BY prediction_id ORDER BY update_id DESC) > 1
        THEN 'superseded'
    ELSE 'applied' END AS outcome
FROM {_PARSED_REQUESTS}"""

LABELS_BY_TRANSACTION = """
SELECT transaction_id, update_id, label AS actual_label,
    count(*) FILTER (p.actual_label = prediction) AS updated_correct,
    count(*) FILTER (p.actual_label <> prediction) AS updated_incorrect,
    count(id) FILTER (p.actual_label IS NULL) AS updated_pending, count(id) > 0 AS is_found
FROM (
    SELECT transaction_id, max(update_id) AS update_id,
        arg_max(label_text IN ('1', 'true'), update_id) AS label
    FROM label_updates
    WHERE route = 'legacy' AND transaction_id IS NOT NULL
        AND label_text IN ('1', 'true', '0', 'false')
    GROUP BY transaction_id)
LEFT JOIN predictions p USING (transaction_id) GROUP BY transaction_id, update_id, label"""

REVIEW_FEEDBACK_TRAINING_SET = f"""
SELECT p.id, transaction_id, type, {MONEY_COLUMNS_SQL}, ingest_date,
    coalesce(actual_label, prediction)::INTEGER AS isfraud,
    CASE WHEN last_update_id IS NOT NULL THEN 'update' WHEN actual_label IS NOT NULL THEN 'review'
        ELSE 'model' END AS label_source
FROM ({APPLY_LABEL_UPDATES}) p JOIN all_transactions t ON t.id = p.transaction_id"""
