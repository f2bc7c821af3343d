"""Approximate Wasserstein drift between any two dates using one sketch per date and column.

A sketch groups values into bins whose width grows with the distance from that date's mean, and
stores each bin's count and mean. The quantization error is at most ``precision`` times the values'
mean absolute deviation. For the reference date this deviation is at most its standard deviation,
and for the other date it is larger by at most twice the true distance. The error in the normalized
distance is therefore at most ``2.2 * precision`` plus ``2 * precision`` times its true value,
regardless of tails and ties. Sketch size depends on the range of the values, not on the row count.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    floor,
    log1p,
    pandas_udf,
    signum,
    stddev_pop,
    struct,
)

from tillwatch.bounded import literal_array, prepare_lookup
from tillwatch.functions.numbers import is_finite
from tillwatch.operators.drift import MIN_SPREAD
from tillwatch.operators.drift_measures import COMPARISON
from tillwatch.operators.monitoring import dates_of
from tillwatch.schemas import DOUBLE
from tillwatch.session import materialize, get_parallelism


def build_daily_sketches(
    df: DataFrame, columns: Sequence[str], precision: float = 0.004
) -> DataFrame:
    """Sketch each day and column: exact ``size`` and ``spread``, plus ``points`` and ``weights``."""
    group_keys = ["day", "column_name"]
    values_df = (
        df.withColumnRenamed("ingest_date", "day")
        .unpivot("day", list(columns), "column_name", "value")
        .where(is_finite(col("value")))
    )
    moments_df = values_df.groupBy(*group_keys).agg(
        avg("value").alias("mean"), stddev_pop("value").alias("spread")
    )
    # Avoid asinh(), which in Spark loses all precision for large negative numbers.
    deviation = col("value") - col("mean")
    log_scaled = signum(deviation) * log1p(F.abs(deviation) / (MIN_SPREAD / 10))
    return (
        values_df.join(prepare_lookup(moments_df), group_keys)
        .groupBy(*group_keys, "spread", floor(log_scaled / (2 * precision)))
        .agg(avg("value").alias("point"), count("*").alias("weight"))
        .groupBy(*group_keys, "spread")
        .agg(
            F.sum("weight").alias("size"),
            collect_list(struct("point", "weight")).alias("bins"),
        )
        .selectExpr(
            *group_keys,
            "size",
            "spread",
            "bins.point AS points",
            "bins.weight AS weights",
        )
    )


def compare_sketches(sketches_df: DataFrame) -> DataFrame:
    """Compute the ``wasserstein`` test inputs for each sketched date against every earlier one.

    Date pairs are distributed across the cluster and joined to their two sketches by key.
    """
    spark = sketches_df.sparkSession
    sketches_df = materialize(sketches_df)
    dates = dates_of(sketches_df.withColumnRenamed("day", "ingest_date"))
    date_array = literal_array([day.isoformat() for day in dates], "date")
    date_pairs_df = spark.range(
        len(dates), numPartitions=get_parallelism(spark)
    ).select(
        date_array[col("id").cast("int")].alias("ingest_date"),
        explode(F.slice(date_array, 1, col("id").cast("int"))).alias("reference_date"),
    )

    def alias_sketch_columns(date_column: str, prefix: str) -> DataFrame:
        return sketches_df.select(
            col("day").alias(date_column),
            "column_name",
            col("size").alias(f"{prefix}_values"),
            *(col(c).alias(f"{prefix}_{c}") for c in ("spread", "points", "weights")),
        )

    distance = pandas_udf(_wasserstein_distances, DOUBLE)(
        "reference_points", "reference_weights", "current_points", "current_weights"
    )
    return (
        date_pairs_df.join(
            alias_sketch_columns("ingest_date", "current"), "ingest_date"
        )
        .repartition(get_parallelism(spark), "reference_date", "column_name")
        .join(
            alias_sketch_columns("reference_date", "reference"),
            ["reference_date", "column_name"],
        )
        .withColumn("distance", distance)
        .select(
            *COMPARISON,
            "reference_values",
            "current_values",
            "reference_spread",
            "distance",
        )
    )


def _wasserstein_distances(
    points: pd.Series,
    weights: pd.Series,
    other_points: pd.Series,
    other_weights: pd.Series,
) -> pd.Series:
    return pd.Series(
        map(_wasserstein_distance, points, weights, other_points, other_weights),
        dtype=float,
    )


def _wasserstein_distance(
    points: np.ndarray,
    weights: np.ndarray,
    other_points: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Return the area between the CDFs of two weighted point sets."""
    all_points = np.concatenate([points, other_points])
    signed_weights = np.concatenate(
        [weights / weights.sum(), -other_weights / other_weights.sum()]
    )
    order = np.argsort(all_points)
    return float(
        (
            np.abs(np.cumsum(signed_weights[order]))[:-1] * np.diff(all_points[order])
        ).sum()
    )
