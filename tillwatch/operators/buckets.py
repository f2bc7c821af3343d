"""Range buckets for computing exact order statistics without a global sort."""

import math
from collections.abc import Callable, Iterable, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, coalesce, col, explode, lit

from tillwatch.bounded import prepare_lookup
from tillwatch.session import get_parallelism

_MIN_BUCKETS = 64
_SAMPLES_PER_BUCKET = 20


def get_bucket_count(spark: SparkSession) -> int:
    """Return a bucket count that keeps buckets smaller than the data's shuffle partitions."""
    return max(_MIN_BUCKETS, 4 * get_parallelism(spark))


def assign_buckets(values_df: DataFrame, boundaries: Iterable[float]) -> DataFrame:
    """Add an ascending ``bucket`` index, splitting the finite double ``value`` at each boundary."""
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    # Adding zero normalizes -0.0 to 0.0, which Bucketizer would otherwise treat as distinct.
    normalized_df = values_df.withColumn("value", col("value") + 0.0)
    bucketed_df = Bucketizer(
        splits=splits, inputCol="value", outputCol="bucket"
    ).transform(normalized_df)
    # Make the column non-nullable so later joins don't push down a null filter that recomputes it.
    return bucketed_df.withColumn("bucket", coalesce(col("bucket").cast("int"), lit(0)))


def estimate_bucket_boundaries(values_df: DataFrame, max_rows: int) -> list[float]:
    """Estimate equal-frequency bucket boundaries for ``value``, given at most ``max_rows`` rows.

    The boundaries come from a small sample. Sampling error only affects load balancing: every
    row is still assigned a bucket, and results are exact for any boundaries.
    """
    fraction = get_sample_fraction(values_df.sparkSession, max_rows)
    return (
        compute_boundaries_from_sample(
            values_df.select("value").sample(fraction=fraction, seed=0)
        )
        if fraction < 1
        else []
    )


def get_sample_fraction(spark: SparkSession, row_count: int) -> float:
    """Return the fraction of rows to sample for :func:`compute_boundaries_from_sample`."""
    return _SAMPLES_PER_BUCKET * get_bucket_count(spark) / max(row_count, 1)


def compute_boundaries_from_sample(sample_df: DataFrame) -> list[float]:
    """Compute equal-frequency bucket boundaries from a sample of the ``value`` column."""
    values = np.sort(sample_df.select("value").toArrow()["value"])
    return values[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET].tolist()


def select_values_at_ranks(
    bucketed_df: DataFrame,
    groups: Sequence[str],
    get_ranks: Callable[[Column], Sequence[Column]],
    counts_df: DataFrame | None = None,
) -> DataFrame:
    """Select the exact values at a few ranks of each group without sorting the group.

    ``bucketed_df`` must have ``value``, a ``bucket`` that increases with it, and non-null group
    keys. ``get_ranks`` maps a group's size to the 1-based target ranks. The first pass counts rows
    per bucket to locate each rank; the second sorts the distinct values of only those buckets.
    Pass precomputed counts per group and bucket as ``counts_df`` to skip the first pass.

    Returns the group columns, ``rank`` and ``value``, omitting ranks beyond a group's size.
    """
    group_window = Window.partitionBy(*groups)
    row_count, rank = col("count"), col("rank")
    contains_rank = (col("before") < rank) & (rank <= col("before") + row_count)
    if counts_df is None:
        counts_df = bucketed_df.groupBy(*groups, "bucket").count()
    target_buckets_df = (
        counts_df.withColumn(
            "before", F.sum(row_count).over(group_window.orderBy("bucket")) - row_count
        )
        .withColumn("group_size", F.sum(row_count).over(group_window))
        .withColumn(
            "rank", explode(array_distinct(array(*get_ranks(col("group_size")))))
        )
        .filter(contains_rank)
        .select(*groups, "bucket", "rank", "before")
    )
    bucket_window = Window.partitionBy(*groups, "rank").orderBy("value")
    return (
        bucketed_df.join(prepare_lookup(target_buckets_df), [*groups, "bucket"])
        .groupBy(*groups, "rank", "before", "value")
        .count()
        .withColumn(
            "before", col("before") + F.sum(row_count).over(bucket_window) - row_count
        )
        .filter(contains_rank)
        .select(*groups, "rank", "value")
    )
