"""Evaluation queries for stored predictions and past training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.numbers import is_finite
from tillwatch.functions.risk import rule_score
from tillwatch.learning.scorers import with_probability
from tillwatch.operators import evaluation, lineage, roc
from tillwatch.operators.promotion import build_promotion_log
from tillwatch.operators.training_sets import filter_usable_examples
from tillwatch.plans.training import log_past_runs
from tillwatch.queries.audit import audit_view
from tillwatch.sources.inputs import read_input
from tillwatch.sources.models import load_model
from tillwatch.sources.warehouse import Warehouse


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class and average precision, recall, F1 and support for reviewed predictions."""
    return evaluation.classification_report(read_input(spark, data_dir, "predictions"))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve of the reviewed predictions for threshold selection."""
    return roc.roc_curve(_read_reviewed_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the reviewed predictions."""
    return roc.roc_auc(_read_reviewed_scores(spark, data_dir)).drop("accuracy")


def roc_auc_approx(
    spark: SparkSession, data_dir: str, width: float = 0.002
) -> DataFrame:
    """Estimate the AUC of all stored probabilities against ground truth, with guaranteed bounds."""
    scored_df = audit_view(spark, data_dir).filter(col("predict_proba").between(0, 1))
    return roc.roc_auc_interval(
        roc.as_scores(scored_df, "isfraud", "predict_proba"), width
    )


def run_promotion_log(
    spark: SparkSession, data_dir: str, min_gain: float = 0.0
) -> DataFrame:
    """Compare each past run with its incumbent model and flag the currently serving run."""
    runs_df = read_input(spark, data_dir, "training_runs")
    scores_df = read_input(spark, data_dir, "validation_scores")
    return log_past_runs(Warehouse.scratch(spark), runs_df, scores_df, min_gain).select(
        "run_id",
        "model_version",
        "training_date",
        "val_rows",
        "val_auc",
        "val_accuracy",
        "incumbent_auc",
        "promoted",
        "serving",
    )


def prediction_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction with the serving run and training date as of its prediction time."""
    runs_df = read_input(spark, data_dir, "training_runs")
    promotion_log_df = build_promotion_log(
        runs_df, read_input(spark, data_dir, "validation_scores")
    )
    predictions_df = read_input(spark, data_dir, "predictions")
    events_df = predictions_df.select("id", "transaction_id", "prediction_time")
    return lineage.with_training_date(
        lineage.with_serving_run(events_df, promotion_log_df), runs_df
    )


def label_request_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label request with its transaction's latest prediction as of ``received_at``."""
    input_dfs = (
        read_input(spark, data_dir, name) for name in ("label_updates", "predictions")
    )
    return lineage.with_current_prediction(*input_dfs)


def daily_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review coverage, precision, recall and AUC per ingest date to track degradation."""
    dated_df = audit_view(spark, data_dir).filter(col("ingest_date").isNotNull())
    scores_df = roc.as_scores(dated_df, "actual_label", "predict_proba", "ingest_date")
    auc_df = roc.roc_auc(scores_df, ["ingest_date"]).select("ingest_date", "auc")
    return (
        evaluation.compute_quality_metrics(dated_df, ["ingest_date"])
        .drop("predicted_frauds", "unlabeled_count", "accuracy", "fraud_f1")
        .join(auc_df, "ingest_date", "left")
    )


def rescore_reviewed_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored model with the original scores on the same reviewed predictions."""
    score_columns = {"earlier": "predict_proba", "stored_model": "rescored"}
    reviewed_df = filter_usable_examples(audit_view(spark, data_dir)).filter(
        col("actual_label").isNotNull() & is_finite(col("predict_proba"))
    )
    rescored_df = with_probability(reviewed_df, load_model(spark, data_dir), "rescored")
    return roc.compare_scorers(rescored_df, "actual_label", score_columns)


def compare_risk_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored model with a risk-rule count baseline on ground-truth labels."""
    df = filter_usable_examples(read_input(spark, data_dir, "all_transactions")).dropna(
        subset="isfraud"
    )
    models = {"risk_rules": rule_score(), "stored_model": load_model(spark, data_dir)}
    for name, model in models.items():
        df = with_probability(df, model, name)
    return roc.compare_scorers(df, "isfraud", {name: name for name in models})


def _read_reviewed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc.as_scores(
        read_input(spark, data_dir, "predictions"), "actual_label", "predict_proba"
    )
