"""The evaluation queries in DuckDB SQL."""

from tillwatch.queries.audit_sql import RISK_EXPRESSIONS
from tillwatch.queries.shared_sql import (
    AUDIT_ROWS,
    CONFUSION_COUNTS,
    IS_KNOWN_OR_NULL_TYPE,
    grouped_auc_sql,
    is_nan_sql,
    model_scores_sql,
    metric_ratio_sql,
)


def _overall_auc_sql(label_col: str, source_sql: str) -> str:
    scores_sql = f"SELECT 0 AS whole, {label_col} AS label, predict_proba AS score FROM {source_sql}"
    return f"""
    SELECT coalesce(max(fraud_rows), 0) AS fraud_rows,
        coalesce(max(legitimate_rows), 0) AS legitimate_rows, max(auc) AS auc
    FROM {grouped_auc_sql("whole", scores_sql)}"""


def _holdout_auc_sql(score_col: str) -> str:
    scores_sql = (
        f"SELECT run_id, isfraud AS label, {score_col} AS score FROM validation_scores"
    )
    return grouped_auc_sql("run_id", scores_sql)


def _stored_model_comparison_sql(
    scored_sql: str, label_col: str, score_col: str, baseline_name: str
) -> str:
    return f"""
WITH scores AS MATERIALIZED (
    SELECT scorer, {label_col} AS label, score FROM {scored_sql}
    UNPIVOT (score FOR scorer IN ({score_col} AS {baseline_name}, probability AS stored_model))),
hits AS (
    SELECT scorer, count(score) AS labeled_rows, avg(((score >= 0.5) = label)::INTEGER) AS accuracy
    FROM (VALUES ('{baseline_name}'), ('stored_model')) AS scorers(scorer)
    LEFT JOIN scores USING (scorer) GROUP BY scorer)
SELECT hits.*, auc, coalesce(auc > min(auc) OVER (), false) AS wins
FROM hits LEFT JOIN {grouped_auc_sql("scorer", "FROM scores")} USING (scorer)"""


_DAILY_AUC = grouped_auc_sql(
    "ingest_date",
    f"SELECT ingest_date, actual_label AS label, predict_proba AS score FROM {AUDIT_ROWS}",
)
_RESCORED_PREDICTIONS = model_scores_sql(
    f"FROM {AUDIT_ROWS}"
    f" WHERE actual_label IS NOT NULL AND isfinite(predict_proba) AND {IS_KNOWN_OR_NULL_TYPE}",
    "id",
)
_RULE_AND_MODEL_SCORES = model_scores_sql(
    f"""SELECT *, {RISK_EXPRESSIONS}, (account_emptied::INTEGER + large_amount::INTEGER + risky_type::INTEGER
        + source_flagged::INTEGER) / 4 AS rule_score
    FROM (SELECT *, 0.0 AS predict_proba FROM all_transactions)
    WHERE isfraud IS NOT NULL AND {IS_KNOWN_OR_NULL_TYPE}""",
    "id",
)

CLASSIFICATION_REPORT = """
WITH reviewed AS (FROM predictions WHERE actual_label IS NOT NULL),
classes AS (
    SELECT row_name,
        coalesce(avg((actual_label = class)::INTEGER) FILTER (prediction = class), 0) AS p,
        coalesce(avg((prediction = class)::INTEGER) FILTER (actual_label = class), 0) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1, count(*) FILTER (actual_label = class) AS n
    FROM reviewed, (VALUES ('legitimate', false), ('fraud', true)) AS names(row_name, class)
    GROUP BY row_name)
SELECT row_name, p AS class_precision, r AS class_recall, f1 AS class_f1, n::BIGINT AS support
FROM (
    FROM classes
    UNION ALL SELECT 'macro_avg', avg(p), avg(r), avg(f1), sum(n) FROM classes
    UNION ALL SELECT 'weighted_avg', sum(p * n) / sum(n), sum(r * n) / sum(n),
        sum(f1 * n) / sum(n), sum(n) FROM classes
    UNION ALL SELECT 'accuracy', NULL, NULL, avg((prediction = actual_label)::INTEGER), count(*)
    FROM reviewed)
WHERE EXISTS (FROM reviewed)"""

ROC_CURVE = """
WITH rises AS (
    SELECT predict_proba AS threshold, count(*) FILTER (actual_label) AS up,
        count(*) FILTER (NOT actual_label) AS across
    FROM predictions WHERE actual_label IS NOT NULL AND isfinite(predict_proba) GROUP BY 1
    UNION ALL SELECT NULL, 0, 0)
SELECT row_number() OVER along - 1 AS point_no, threshold,
    sum(up) OVER along::BIGINT AS tp, sum(across) OVER along::BIGINT AS fp,
    tp / nullif(sum(up) OVER (), 0) AS tpr, fp / nullif(sum(across) OVER (), 0) AS fpr,
    coalesce(point_no > 1 AND up = lead(up) OVER along AND across = lead(across) OVER along, false)
        AS droppable
FROM rises WINDOW along AS (ORDER BY threshold DESC NULLS FIRST)"""

ROC_AUC = _overall_auc_sql("actual_label", "predictions")

# Exact reference AUC, which must fall within the approximate query's bounds.
TRUE_CLASS_AUC = _overall_auc_sql(
    "isfraud", f"{AUDIT_ROWS} WHERE predict_proba BETWEEN 0 AND 1"
)

RUN_PROMOTION_LOG = f"""
WITH holdouts AS (
    SELECT run_id, count(*) AS val_rows,
        avg(((candidate_proba >= 0.5 AND NOT {is_nan_sql("candidate_proba")}) = isfraud)::INTEGER)
            AS val_accuracy
    FROM validation_scores GROUP BY run_id),
judged AS (
    SELECT run_id, row_number() OVER (ORDER BY finished_at, run_id)::INTEGER AS model_version,
        training_date, val_rows, coalesce(candidate.auc, 0) AS val_auc, val_accuracy,
        incumbent.auc AS incumbent_auc, coalesce(val_auc > incumbent_auc, true) AS promoted
    FROM training_runs JOIN holdouts USING (run_id)
    LEFT JOIN {_holdout_auc_sql("candidate_proba")} candidate USING (run_id)
    LEFT JOIN {_holdout_auc_sql("incumbent_proba")} incumbent USING (run_id))
SELECT *, model_version IS NOT DISTINCT FROM max(model_version) FILTER (promoted) OVER () AS serving
FROM judged"""

PREDICTION_LINEAGE = f"""
WITH promotions AS MATERIALIZED (
    SELECT run_id, model_version, val_auc, finished_at AS serving_since
    FROM ({RUN_PROMOTION_LOG}) JOIN training_runs USING (run_id) WHERE promoted)
SELECT id, transaction_id, prediction_time, promotions.*, (
    SELECT training_date FROM training_runs t
    WHERE training_date IS NOT NULL AND finished_at <= prediction_time
    ORDER BY finished_at DESC, t.run_id DESC LIMIT 1) AS training_date
FROM predictions LEFT JOIN promotions ON serving_since <= prediction_time
QUALIFY row_number() OVER (PARTITION BY id ORDER BY serving_since DESC, run_id DESC) = 1"""

LABEL_REQUEST_LINEAGE = """
WITH requests AS (
    SELECT DISTINCT update_id, received_at, prediction_id,
        coalesce(u.transaction_id, p.transaction_id) AS transaction_id
    FROM label_updates u LEFT JOIN predictions p ON p.id = u.prediction_id)
SELECT r.*, id AS current_id, prediction_time, prediction, predict_proba,
    prediction_id <> id AS outdated
FROM requests r
LEFT JOIN predictions p ON p.transaction_id = r.transaction_id AND prediction_time <= received_at
QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY prediction_time DESC, id DESC) = 1"""

DAILY_MODEL_QUALITY = f"""
SELECT cells.*, auc FROM (
    SELECT ingest_date, count(*) AS total_predictions, count(actual_label) AS labeled_count,
        {CONFUSION_COUNTS}, {metric_ratio_sql("tp", "tp + fp")} AS fraud_precision,
        {metric_ratio_sql("tp", "tp + fn")} AS fraud_recall
    FROM {AUDIT_ROWS} WHERE ingest_date IS NOT NULL GROUP BY ingest_date) cells
LEFT JOIN {_DAILY_AUC} USING (ingest_date)"""

RESCORE_REVIEWED_PREDICTIONS = _stored_model_comparison_sql(
    _RESCORED_PREDICTIONS, "actual_label", "predict_proba", "earlier"
)

COMPARE_RISK_RULES = _stored_model_comparison_sql(
    _RULE_AND_MODEL_SCORES, "isfraud", "rule_score", "risk_rules"
)
