"""Profile the full log, producing detailed tables and a summary report of key metrics."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tillwatch.bounded import create_local_df
from tillwatch.functions.draws import DEFAULT_SEED, random_uniform
from tillwatch.functions.labels import fraud_class
from tillwatch.operators import profiling
from tillwatch.operators.buckets import (
    compute_boundaries_from_sample,
    get_sample_fraction,
    assign_buckets,
)
from tillwatch.schemas import (
    KNOWN_TYPES,
    LOG_COLUMNS,
    MONEY_COLUMNS,
    STRING,
    build_schema,
)
from tillwatch.session import materialize, run_concurrently
from tillwatch.sources.warehouse import Warehouse

_COUNT_MEASURES = ("rows", "flagged_rows", "missing")
_MONEY_MEASURES = (
    "fraud_mean",
    "legitimate_mean",
    "fraud_median",
    "legitimate_median",
    "label_correlation",
)
_REPORT_ROWS = (
    *((measure, "all") for measure in ("rows", "flagged_rows", "fraud_percent")),
    *(("missing", name) for name in LOG_COLUMNS),
    *((measure, name) for name in KNOWN_TYPES for measure in ("rows", "fraud_percent")),
    *((measure, name) for name in MONEY_COLUMNS for measure in _MONEY_MEASURES),
)


def explore(warehouse: Warehouse, log: DataFrame) -> DataFrame:
    """Write all log profiles and return one ``figure`` per ``measure`` and ``subject``."""
    builders = _get_profile_builders(warehouse.spark, log)

    def write_profile(name: str) -> DataFrame:
        return warehouse.report(name).replace(builders[name]())

    results = run_concurrently(
        warehouse.spark, *(partial(write_profile, name) for name in builders)
    )
    profiles = dict(zip(builders, results, strict=True))
    metrics = reduce(DataFrame.union, _extract_summary_metrics(profiles)).toDF(
        "measure", "subject", "figure"
    )
    report_keys = create_local_df(
        warehouse.spark, _REPORT_ROWS, build_schema(measure=STRING, subject=STRING)
    )
    metric_value = coalesce("figure", when(col("measure").isin(*_COUNT_MEASURES), 0.0))
    report = report_keys.join(metrics, report_keys.columns, "left").withColumn(
        "figure", metric_value
    )
    return warehouse.report("exploration").replace(report)


def _get_profile_builders(
    spark: SparkSession, log: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each profile. Building them all takes five scans of the log.

    The scans compute: counts and moments; correlations; flagged rows, plus a sample for bucket
    boundaries; bucket and histogram counts; and quartiles.
    """
    pairs = profiling.get_numeric_column_pairs(log.select(*LOG_COLUMNS))
    pairs += [(name, "true_class") for name in MONEY_COLUMNS]
    labeled_df = log.withColumn("true_class", fraud_class(col("isfraud")))
    aggregated_df, correlations = run_concurrently(
        spark,
        lambda: materialize(profiling.preaggregate_log(log)),
        lambda: materialize(profiling.compute_correlations(labeled_df, pairs)),
    )
    value_count = (aggregated_df.agg(F.sum("repeats")).first()[0] or 0) * len(
        MONEY_COLUMNS
    )
    random_value = random_uniform(col("log_id"), DEFAULT_SEED, "borders")
    is_sampled = random_value < get_sample_fraction(spark, value_count)
    moments, sampled_or_flagged_df = run_concurrently(
        spark,
        lambda: materialize(profiling.pool_moments(aggregated_df)),
        lambda: materialize(log.filter(is_sampled | (col("isflaggedfraud") != 0))),
    )
    group_cols = profiling.CLASS_AND_COLUMN
    is_label_pair = col("column_b") == "true_class"
    boundaries = compute_boundaries_from_sample(
        profiling.unpivot_money_by_class(sampled_or_flagged_df.filter(is_sampled))
    )
    money_df = assign_buckets(profiling.unpivot_money_by_class(log), boundaries)
    binned_df = profiling.with_bins(money_df, moments, group_cols)
    counts = materialize(
        binned_df.groupBy(*group_cols, "bucket", *profiling.BIN_COLUMNS).count()
    )
    bucket_counts = counts.groupBy(*group_cols, "bucket").agg(
        F.sum("count").alias("count")
    )
    return {
        "missing_values": partial(
            profiling.null_profile, aggregated_df.drop("moments")
        ),
        "class_balance": partial(profiling.class_balance, aggregated_df),
        "types": partial(profiling.type_counts, aggregated_df),
        "money_summary": partial(
            profiling.with_quartiles, moments, money_df, group_cols, bucket_counts
        ),
        "money_histograms": partial(profiling.filled_histograms, counts, group_cols),
        "frauds_per_step": partial(profiling.frauds_per_step, aggregated_df),
        "correlation_matrix": partial(
            profiling.full_matrix, correlations.filter(~is_label_pair)
        ),
        "label_correlations": partial(correlations.where, is_label_pair),
        "flagged_rows": partial(profiling.flagged_rows, sampled_or_flagged_df),
    }


def _extract_summary_metrics(profiles: Mapping[str, DataFrame]) -> Sequence[DataFrame]:
    """Extract the summary report's (measure, subject, figure) rows from the written profiles."""
    class_name = "if(isfraud = 1, 'fraud', 'legitimate')"
    return [
        profiles["missing_values"].selectExpr(
            "'rows'", "'all'", "double(max(total_rows))"
        ),
        profiles["flagged_rows"].selectExpr("'flagged_rows'", "'all'", "count(*)"),
        profiles["class_balance"].selectExpr(
            "'fraud_percent'", "'all'", "sum(isfraud * class_percent)"
        ),
        profiles["missing_values"].selectExpr(
            "'missing'", "column_name", "missing_rows"
        ),
        profiles["types"].selectExpr(
            "stack(2, 'rows', type, double(row_count), 'fraud_percent', type, 100 * fraud_rate)"
        ),
        profiles["money_summary"].selectExpr(
            f"stack(2, {class_name} || '_mean', column_name, mean,"
            f" {class_name} || '_median', column_name, q50)"
        ),
        profiles["label_correlations"].selectExpr(
            "'label_correlation'", "column_a", "correlation"
        ),
    ]
