"""Training data preparation: row selection, feature engineering, splitting and rebalancing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, when

from tillwatch.functions.dates import day_of_step
from tillwatch.functions.draws import DEFAULT_SEED
from tillwatch.functions.text import is_risky_type
from tillwatch.learning import features, smote
from tillwatch.learning.neighbours import nearest_neighbours
from tillwatch.operators import sampling, training_sets
from tillwatch.operators.validation import unknown_type
from tillwatch.plans.screening import quarantine_invalid_rows
from tillwatch.plans.training import report_class_counts
from tillwatch.queries.audit import audit_view
from tillwatch.schemas import DETAIL_COLUMNS
from tillwatch.sources.inputs import read_input
from tillwatch.sources.models import load_features, save_features
from tillwatch.sources.warehouse import Warehouse


def fraud_first_training_set(
    spark: SparkSession, data_dir: str, budget: int = 20_000
) -> DataFrame:
    """Build a training set of at most ``budget`` rows, prioritizing the rare predicted frauds."""
    selected_df = training_sets.select_frauds_first(audit_view(spark, data_dir), budget)
    return training_sets.with_feedback_label(selected_df).select(
        "row_no",
        "id",
        *DETAIL_COLUMNS,
        "isflaggedfraud",
        "ingest_date",
        "isfraud",
        "label_source",
    )


def training_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each training source's size, classes, cutoff date and whether retraining uses it."""
    return training_sets.compare_sources(
        read_input(spark, data_dir, "predictions"),
        read_input(spark, data_dir, "all_transactions"),
    )


def fit_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit feature scaling on the master table, save it and return the feature matrix."""
    warehouse = Warehouse.scratch(spark)
    master_df = read_input(spark, data_dir, "all_transactions")
    valid_df = quarantine_invalid_rows(
        warehouse, "unknown_types", master_df, "id", unknown_type()
    )
    fitted_features = features.fit_features(valid_df)
    save_features(spark, fitted_features, warehouse.root)
    return features.build_feature_matrix(valid_df, fitted_features, "id")


def encode_learned_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the master table's type vocabulary, then use it to one-hot encode the log."""
    vocab_df = features.fit_vocabulary(read_input(spark, data_dir, "all_transactions"))
    saved_vocab_df = (
        Warehouse.scratch(spark).report("type_vocabulary").replace(vocab_df)
    )
    encoded_df = features.encode_types(
        read_input(spark, data_dir, "transaction_log"), saved_vocab_df
    )
    return encoded_df.select("log_id", "indicator_count", "hot_index", "hot_name")


def apply_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature vector per log row using the stored model's scaling and feature order."""
    feature_vector = array(*features.feature_values(load_features(spark, data_dir)))
    log_df = read_input(spark, data_dir, "transaction_log")
    valid_df = quarantine_invalid_rows(
        Warehouse.scratch(spark), "unknown_types", log_df, "log_id", unknown_type()
    )
    return valid_df.select("log_id", feature_vector.alias("features"))


def random_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible 80/20 split of the log into ``train`` and ``test``."""
    split = when(sampling.random_holdout("log_id", seed=seed), "test").otherwise(
        "train"
    )
    return read_input(spark, data_dir, "transaction_log").select(
        "log_id", split.alias("split")
    )


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible 80/20 split of labeled master rows with exact class proportions."""
    labeled_df = read_input(spark, data_dir, "all_transactions").filter(
        col("isfraud").isNotNull()
    )
    is_holdout = sampling.stratified_holdout(labeled_df, "id", "isfraud", seed=seed)
    split = when(is_holdout, "validation").otherwise("train")
    return labeled_df.select("id", "isfraud", split.alias("split"))


def fixed_size_sample(
    spark: SparkSession, data_dir: str, size: int = 100_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a seeded random sample of exactly ``size`` transfers and cash-outs, or all if fewer."""
    log_df = read_input(spark, data_dir, "transaction_log")
    return sampling.exact_sample(
        log_df.filter(is_risky_type(col("type"))), "log_id", size, seed
    )


def first_rows_per_day(
    spark: SparkSession, data_dir: str, size: int = 2000
) -> DataFrame:
    """Return each day's first ``size`` rows in arrival order, to cap daily scoring volume."""
    log_df = read_input(spark, data_dir, "transaction_log")
    with_day_df = log_df.withColumn("simulation_day", day_of_step(col("step")))
    earliest_df = sampling.get_earliest_per_group(
        with_day_df, "simulation_day", "log_id", size
    )
    return earliest_df.select("simulation_day", "row_no", *log_df.columns)


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact five nearest same-class neighbours of each minority-class transaction."""
    return _find_minority_neighbours(
        _build_master_feature_matrix(spark, data_dir), recall=1.0
    )


def minority_neighbours_approx(
    spark: SparkSession, data_dir: str, recall: float = 0.92
) -> DataFrame:
    """Approximate ``minority_neighbours`` with less shuffling; ``recall`` is the minimum recall."""
    return _find_minority_neighbours(
        _build_master_feature_matrix(spark, data_dir), recall
    )


def smote_rebalance(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return features of the labeled master rows, oversampled with SMOTE to equal class counts."""
    examples_df = _build_master_feature_matrix(spark, data_dir)
    class_counts = smote.ClassCounts.of(examples_df)
    report_class_counts(Warehouse.scratch(spark), class_counts, class_counts.balanced())
    return smote.rebalance(examples_df, class_counts, seed).withColumnRenamed(
        "label", "isfraud"
    )


def _build_master_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    master_df = read_input(spark, data_dir, "all_transactions")
    examples_df = training_sets.filter_usable_examples(
        training_sets.build_master_examples(master_df)
    )
    fitted_features = features.fit_features(examples_df)
    return features.build_feature_matrix(
        examples_df, fitted_features, "id", "label", fill_missing=True
    )


def _find_minority_neighbours(examples_df: DataFrame, recall: float) -> DataFrame:
    minority_df = smote.minority_rows(examples_df, smote.ClassCounts.of(examples_df))
    feature_columns = smote.feature_columns(examples_df)
    return nearest_neighbours(
        minority_df, feature_columns, smote.NEIGHBOURS, recall=recall
    )
