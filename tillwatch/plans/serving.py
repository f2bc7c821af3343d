"""Evaluate a candidate model of any type against the serving model, and promote it if it wins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.learning.logistic import fit_logistic
from tillwatch.learning.scorers import score
from tillwatch.operators import roc
from tillwatch.operators.validation import unknown_type, unscorable_reason
from tillwatch.plans.screening import quarantine_invalid_rows
from tillwatch.sources.models import load_model
from tillwatch.sources.warehouse import Warehouse


def train_logistic(warehouse: Warehouse, l2_weight: float = 1.0) -> str:
    """Fit a logistic regression to the master table's labels, save it, and return its path."""
    transactions = warehouse.transactions.read()
    valid_df = quarantine_invalid_rows(
        warehouse, "unknown_types", transactions, "id", unknown_type()
    )
    model = fit_logistic(valid_df.withColumnRenamed("isfraud", "label"), l2_weight)
    return warehouse.models.save(model, {"l2_weight": l2_weight})


def evaluate_candidate_model(
    warehouse: Warehouse, model_path: str, log: DataFrame, *, force: bool = False
) -> DataFrame:
    """Score the log with the candidate and serving models in one pass, and record the run.

    Reports both AUCs on the labeled rows. The candidate is promoted if its AUC is higher or
    ``force`` is set. Rows that cannot be scored are quarantined, and if either model is
    incomplete, nothing is written. Returns the scores, with the serving model's probability in
    ``stored_proba``.
    """
    registry = warehouse.models
    candidate = load_model(warehouse.spark, model_path)
    incumbent = registry.load(registry.serving())
    valid_df = quarantine_invalid_rows(
        warehouse, "unscorable_rows", log, "log_id", unscorable_reason()
    )
    scored_df = score(
        score(valid_df, candidate), incumbent, "stored_proba", "stored_prediction"
    )
    output_columns = (
        "log_id",
        "isfraud",
        "predict_proba",
        "prediction",
        "stored_proba",
        "stored_prediction",
    )
    scores = warehouse.report("trial_scores").replace(scored_df.select(*output_columns))
    labeled = scores.withColumn("label", col("isfraud").cast("boolean"))
    scorers = {"candidate": "predict_proba", "incumbent": "stored_proba"}
    comparison = warehouse.report("trial_auc").replace(
        roc.compare_scorers(labeled, "label", scorers)
    )
    candidate_metrics, incumbent_metrics = sorted(
        comparison.collect(), key=lambda row: row.scorer
    )
    run = {
        "model_path": model_path,
        "val_rows": candidate_metrics.labeled_rows,
        "val_auc": candidate_metrics.auc,
        "val_accuracy": candidate_metrics.accuracy,
        "incumbent_auc": incumbent_metrics.auc,
    }
    registry.log_run(run, promoted=force or candidate_metrics.wins)
    return scores
