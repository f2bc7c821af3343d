"""Training, scoring and the daily job, each run against a copy of the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillwatch.bounded import create_local_df
from tillwatch.learning.boosting import DEFAULT_SETTINGS, BoostSettings
from tillwatch.learning.scorers import score
from tillwatch.operators.requests import WHOLE_BODY_RECORD_NO, is_valid_record
from tillwatch.operators.validation import unscorable_reason
from tillwatch.plans import scoring, serving, training
from tillwatch.plans.daily import run_day
from tillwatch.plans.requests import answer_requests
from tillwatch.plans.screening import quarantine_invalid_rows
from tillwatch.sources.inputs import read_input, with_source_file
from tillwatch.sources.models import RUNS, load_features, load_model
from tillwatch.sources.warehouse import INHERITABLE, Warehouse


def daily_run(
    spark: SparkSession, data_dir: str, settings: BoostSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the daily job for the log's latest date: ingest, check drift, retrain and score."""
    warehouse = Warehouse.scratch(spark, data_dir, *INHERITABLE)
    return run_day(
        warehouse, read_input(spark, data_dir, "transaction_log"), settings=settings
    )


def score_daily_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every day of the log with the stored model, linking each row to its transaction."""
    warehouse = Warehouse.scratch(spark, data_dir, "all_transactions", "model")
    log_df = with_source_file(read_input(spark, data_dir, "transaction_log"))
    scoring.report_scoring(warehouse, scoring.score_log(warehouse, log_df))
    return warehouse.predictions.read().select(
        "log_id",
        "ingest_date",
        "transaction_id",
        "existing_id",
        "inserted",
        "predict_proba",
        "prediction",
        "actual_label",
    )


def daily_scoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every day of the log and return the per-date metrics collected during the write.

    ``lookup_misses`` counts scored rows with no matching transaction in the master table, and
    ``added_rows`` counts the transactions inserted for them.
    """
    warehouse = Warehouse.scratch(spark, data_dir, "all_transactions", "model")
    log_df = with_source_file(read_input(spark, data_dir, "transaction_log"))
    return scoring.report_scoring(warehouse, scoring.score_log(warehouse, log_df))


def score_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the JSON request batches with the stored model, marking invalid records as rejected."""
    warehouse = Warehouse.scratch(spark, data_dir, "model")
    records_df = answer_requests(
        warehouse, read_input(spark, data_dir, "score_requests")
    )
    status = when(is_valid_record(), "scored").otherwise("rejected").alias("status")
    return records_df.filter(col("record_no") != WHOLE_BODY_RECORD_NO).select(
        "request_id",
        "record_no",
        status,
        "type",
        "amount",
        "predict_proba",
        "prediction",
    )


def score_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the CSV exports with the stored model and quarantine unscorable rows."""
    warehouse = Warehouse.scratch(spark, data_dir, "model")
    scored_df = scoring.score_exports(
        warehouse, read_input(spark, data_dir, "export_lines")
    )
    return scored_df.select(
        "file_name", "line_no", "amount", "predict_proba", "prediction"
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, settings: BoostSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Retrain on predictions and reviews; return the run's metrics and promotion status."""
    run = training.retrain(Warehouse.scratch(spark, data_dir, *INHERITABLE), settings)
    return create_local_df(spark, [run] if run else [], RUNS).select(
        "run_id",
        "labeled_rows",
        "fraud_rows",
        "training_date",
        "val_rows",
        "train_rows",
        "val_auc",
        "val_accuracy",
        "incumbent_auc",
        "promoted",
    )


def bootstrap_baseline_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored model on the master table's ground-truth labels to set a baseline."""
    return training.measure_baseline(
        Warehouse.scratch(spark, data_dir, "all_transactions", "model")
    )


def train_first_model(
    spark: SparkSession, data_dir: str, settings: BoostSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train, evaluate and save an initial model from the log; return its split and test scores."""
    log_df = read_input(spark, data_dir, "transaction_log")
    return training.train_first_model(Warehouse.scratch(spark), log_df, settings)


def saved_model_scoring(
    spark: SparkSession, data_dir: str, settings: BoostSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on the master table, save the model, and score the log with the reloaded model."""
    warehouse = Warehouse.scratch(spark, data_dir, "all_transactions")
    model = load_model(spark, training.train_on_master(warehouse, settings))
    log_df = read_input(spark, data_dir, "transaction_log")
    valid_df = quarantine_invalid_rows(
        warehouse, "unscorable_rows", log_df, "log_id", unscorable_reason()
    )
    return score(valid_df, model).select(
        "log_id", "isfraud", "predict_proba", "prediction"
    )


def export_boosted_model(
    spark: SparkSession, data_dir: str, settings: BoostSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train boosted trees on the stored features and export a drop-in replacement node table."""
    warehouse = Warehouse.scratch(spark, data_dir, "all_transactions")
    return training.export_model(warehouse, load_features(spark, data_dir), settings)


def serve_logistic_model(
    spark: SparkSession, data_dir: str, l2_weight: float = 1.0
) -> DataFrame:
    """Fit, save and serve a logistic regression; score the log with both it and the tree model."""
    warehouse = Warehouse.scratch(spark, data_dir, "all_transactions", "model")
    saved_model = serving.train_logistic(warehouse, l2_weight)
    log_df = read_input(spark, data_dir, "transaction_log")
    return serving.evaluate_candidate_model(warehouse, saved_model, log_df, force=True)
