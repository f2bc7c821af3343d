"""Evaluate training runs on their holdout scores and select the model to serve."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from tillwatch.functions.labels import is_fraud_score
from tillwatch.operators.ordering import number_rows
from tillwatch.operators.roc import roc_auc, stack_scores


def build_promotion_log(
    runs_df: DataFrame, holdout_scores_df: DataFrame, min_gain: float = 0.0
) -> DataFrame:
    """Return each run that has holdout rows, with its ``model_version``, metrics and ``promoted``.

    A run is promoted if its AUC exceeds the incumbent model's AUC on the same rows by more than
    ``min_gain``, or if the incumbent has no AUC on those rows.
    """
    score_columns = {"candidate": "candidate_proba", "incumbent": "incumbent_proba"}

    def get_scorer_auc(scorer: str) -> Column:
        return F.max(when(col("scorer") == scorer, col("auc")))

    auc_df = (
        roc_auc(
            stack_scores(holdout_scores_df, "isfraud", score_columns, "run_id"),
            ["run_id", "scorer"],
        )
        .groupBy("run_id")
        .agg(
            get_scorer_auc("candidate").alias("val_auc"),
            get_scorer_auc("incumbent").alias("incumbent_auc"),
        )
    )
    is_correct = is_fraud_score(col("candidate_proba")) == col("isfraud")
    holdout_metrics_df = holdout_scores_df.groupBy("run_id").agg(
        count("*").alias("val_rows"), avg(is_correct.cast("int")).alias("val_accuracy")
    )
    incumbent_auc = col("incumbent_auc")
    evaluated_runs_df = (
        runs_df.join(holdout_metrics_df, "run_id")
        .join(auc_df, "run_id", "left")
        .fillna({"val_auc": 0.0})
        .withColumn(
            "promoted",
            incumbent_auc.isNull() | (col("val_auc") > incumbent_auc + min_gain),
        )
    )
    versioned_df = number_rows(
        evaluated_runs_df, ["finished_at", "run_id"], "model_version"
    )
    return versioned_df.withColumn("model_version", col("model_version").cast("int"))


def with_serving_flag(promotion_log_df: DataFrame) -> DataFrame:
    """Add ``serving``, which is true only for the promoted run with the highest version."""
    latest_promoted_version = (
        promotion_log_df.filter("promoted").agg(F.max("model_version")).scalar()
    )
    return promotion_log_df.withColumn(
        "serving", col("model_version").eqNullSafe(latest_promoted_version)
    )
