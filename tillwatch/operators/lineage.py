"""Point-in-time lineage for predictions and their label updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tillwatch.operators.as_of import as_of_join


def with_serving_run(
    predictions_df: DataFrame, evaluated_runs_df: DataFrame
) -> DataFrame:
    """Add the latest promoted run that had finished by prediction time, or nulls if none had."""
    promotions_df = evaluated_runs_df.filter("promoted").selectExpr(
        "run_id", "model_version", "val_auc", "finished_at AS serving_since"
    )
    return as_of_join(
        predictions_df,
        promotions_df,
        "prediction_time",
        "serving_since",
        ties=["run_id"],
    )


def with_training_date(predictions_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Add the ``training_date`` as of prediction time. Any run with one counts, promoted or not."""
    training_dates_df = runs_df.filter(col("training_date").isNotNull()).selectExpr(
        "training_date", "finished_at AS trained_at", "run_id AS trained_by"
    )
    joined_df = as_of_join(
        predictions_df,
        training_dates_df,
        "prediction_time",
        "trained_at",
        ties=["trained_by"],
    )
    return joined_df.drop("trained_at", "trained_by")


def with_current_prediction(
    updates_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Join each label request to its transaction's latest prediction as of ``received_at``.

    A missing transaction id is taken from the referenced prediction. ``outdated`` is true if that
    prediction was not the current one, meaning the analyst reviewed a stale score. It is null
    unless the request references a prediction and a current prediction existed.
    """
    transaction_lookup_df = predictions_df.selectExpr(
        "id AS prediction_id", "transaction_id AS owner_id"
    )
    requests_df = (
        updates_df.select("update_id", "received_at", "prediction_id", "transaction_id")
        .distinct()
        .join(transaction_lookup_df, "prediction_id", "left")
        .withColumn("transaction_id", coalesce("transaction_id", "owner_id"))
        .select("update_id", "received_at", "prediction_id", "transaction_id")
    )
    scores_df = predictions_df.selectExpr(
        "transaction_id",
        "id AS current_id",
        "prediction_time",
        "prediction",
        "predict_proba",
    )
    joined_df = as_of_join(
        requests_df,
        scores_df,
        "received_at",
        "prediction_time",
        ["transaction_id"],
        ["current_id"],
    )
    return joined_df.withColumn("outdated", col("prediction_id") != col("current_id"))
