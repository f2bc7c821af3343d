"""Queries that apply analysts' label requests and report their outcomes."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.labeling import request_outcomes
from tillwatch.plans import reviews
from tillwatch.schemas import PREDICTIONS
from tillwatch.sources.inputs import read_input
from tillwatch.sources.warehouse import Warehouse


def apply_label_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest valid label request per prediction into a copy of the predictions."""
    warehouse = Warehouse.scratch(spark, data_dir, "predictions")
    reviews.apply_label_updates(warehouse, read_input(spark, data_dir, "label_updates"))
    return reviews.labeled_predictions(warehouse).select(
        *PREDICTIONS.names, "last_update_id"
    )


def label_update_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each label request so that its sender can be notified."""
    outcomes = request_outcomes(
        read_input(spark, data_dir, "label_updates"),
        read_input(spark, data_dir, "predictions"),
    )
    return outcomes.select(
        "update_id", "route", "prediction_id", "parsed_label", "outcome"
    )


def labels_by_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply labels keyed by transaction id and count the predictions that each one updated."""
    warehouse = Warehouse.scratch(spark, data_dir, "predictions")
    return reviews.apply_transaction_labels(
        warehouse, read_input(spark, data_dir, "label_updates")
    )


def review_feedback_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending label requests and build the next training set from the result."""
    warehouse = Warehouse.scratch(spark, data_dir, "predictions", "all_transactions")
    reviews.apply_label_updates(warehouse, read_input(spark, data_dir, "label_updates"))
    return reviews.publish_training_set(warehouse)
