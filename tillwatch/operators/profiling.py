"""Descriptive statistics for the transaction log.

Profiles that only count rows also accept the output of :func:`preaggregate_log` instead of the log.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    covar_pop,
    desc,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode,
    sequence,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from tillwatch.bounded import (
    broadcast_if_fits,
    literal_array,
    create_local_df,
    prepare_lookup,
    coalesce_partitions,
)
from tillwatch.functions.labels import flag_is_set, fraud_class
from tillwatch.functions.numbers import finite_or_null, is_finite, nan_to_null
from tillwatch.functions.text import normalized_type
from tillwatch.operators.buckets import (
    estimate_bucket_boundaries,
    select_values_at_ranks,
    assign_buckets,
)
from tillwatch.operators.ordering import number_rows
from tillwatch.schemas import (
    FLAG_COLUMNS,
    INT,
    LOG_COLUMNS,
    MONEY_COLUMNS,
    STRING,
    build_schema,
)
from tillwatch.session import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
CLASS_AND_COLUMN = ("isfraud", "column_name")
BIN_COLUMNS = ("low", "high", "bin_no")


def preaggregate_log(log: DataFrame) -> DataFrame:
    """Aggregate log rows by step, type, flags and missing-value pattern.

    Adds the row count as ``repeats`` and the ``moments`` of the finite money values. Non-missing
    values in the other columns are replaced with a placeholder.
    """

    def to_placeholder(name: str) -> Column:
        is_money = name in MONEY_COLUMNS
        is_present = (nan_to_null(col(name)) if is_money else col(name)).isNotNull()
        return when(is_present, 0.0 if is_money else "").alias(name)

    moments = (
        struct(
            lit(name).alias("column_name"),
            *_moment_aggregates(finite_or_null(col(name))),
        )
        for name in MONEY_COLUMNS
    )
    group_keys = (
        n if n in ("step", "type", *FLAG_COLUMNS) else to_placeholder(n)
        for n in LOG_COLUMNS
    )
    return log.groupBy(*group_keys).agg(
        F.count("*").alias("repeats"), array(*moments).alias("moments")
    )


def pool_moments(preaggregated_df: DataFrame) -> DataFrame:
    """Combine the per-group moments from :func:`preaggregate_log` by class and money column."""
    count, mean = col("value_count"), col("mean")
    partials_df = preaggregated_df.select(
        fraud_class(col("isfraud")).alias("isfraud"), inline("moments")
    )
    partials_df = partials_df.filter(col("isfraud").isNotNull() & (count > 0))
    pooled_mean = (F.sum(count * mean) / F.sum(count)).alias("center")
    pooled_means_df = partials_df.groupBy(*CLASS_AND_COLUMN).agg(pooled_mean)
    sum_of_squares = (count - 1) * zeroifnull("std") ** 2 + count * (
        mean - col("center")
    ) ** 2
    return (
        partials_df.join(
            broadcast_if_fits(pooled_means_df, 2 * len(MONEY_COLUMNS)),
            list(CLASS_AND_COLUMN),
        )
        .groupBy(*CLASS_AND_COLUMN)
        .agg(
            F.sum(count).alias("value_count"),
            F.max("center").alias("mean"),
            sqrt(try_divide(F.sum(sum_of_squares), F.sum(count) - 1)).alias("std"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def null_profile(frame: DataFrame) -> DataFrame:
    """Report each column's type and missing-value count, including NaN, in a single scan."""

    def profile_column(name: str, data_type: str) -> Column:
        value = (
            nan_to_null(col(name)) if data_type in ("float", "double") else col(name)
        )
        non_null_count = _rows(frame, value.isNotNull())
        return struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            _rows(frame).alias("total_rows"),
            (_rows(frame) - non_null_count).alias("missing_rows"),
            non_null_count.alias("present_rows"),
        )

    profiles = array(
        *(profile_column(*column) for column in frame.dtypes if column[0] != "repeats")
    )
    return frame.agg(profiles.alias("profiles")).select(inline("profiles"))


def class_balance(rows: DataFrame) -> DataFrame:
    """Return the count and percentage of labeled rows in each class."""
    counts = (
        rows.filter(col("isfraud").isNotNull())
        .groupBy(fraud_class(col("isfraud")).alias("isfraud"))
        .agg(_rows(rows).alias("row_count"))
    )
    total_count = F.sum("row_count").over(Window.partitionBy())
    return counts.withColumn("class_percent", 100.0 * col("row_count") / total_count)


def type_counts(log: DataFrame) -> DataFrame:
    """Return per-class row counts and the fraud rate for each normalized, non-blank type."""
    label = fraud_class(col("isfraud"))
    return (
        log.groupBy(normalized_type(col("type")).alias("type"))
        .agg(
            _rows(log).alias("row_count"),
            _rows(log, label == 1).alias("fraud_rows"),
            _rows(log, label == 0).alias("legitimate_rows"),
            try_divide(_rows(log, label == 1), _rows(log, label.isNotNull())).alias(
                "fraud_rate"
            ),
        )
        .filter(col("type").isNotNull())
    )


def rank_types(log: DataFrame) -> DataFrame:
    """Rank :func:`type_counts` by row count and by fraud rate; dirty logs may have many types."""
    count_ranked_df = number_rows(
        type_counts(log), [desc("row_count"), "type"], "count_rank"
    )
    ranked_df = number_rows(
        count_ranked_df, [desc_nulls_last("fraud_rate"), "type"], "rate_rank"
    )
    return ranked_df.withColumns(
        {c: col(c).cast("int") for c in ("count_rank", "rate_rank")}
    )


def frauds_per_step(log: DataFrame) -> DataFrame:
    """Count total and fraud rows for each hourly step present in the log."""
    fraud_count = _rows(log, flag_is_set(col("isfraud")))
    return (
        log.filter(col("step").isNotNull())
        .groupBy("step")
        .agg(_rows(log).alias("row_count"), fraud_count.alias("fraud_rows"))
    )


def flagged_rows(log: DataFrame) -> DataFrame:
    """Return the rows that the source system flagged as fraud."""
    return log.filter(col("isflaggedfraud") != 0)


def unpivot_money_by_class(log: DataFrame) -> DataFrame:
    """Unpivot the finite money values of labeled rows into class, ``column_name`` and ``value``."""
    return (
        log.filter(col("isfraud").isNotNull())
        .withColumn("isfraud", fraud_class(col("isfraud")))
        .unpivot("isfraud", list(MONEY_COLUMNS), "column_name", "value")
        .filter(is_finite(col("value")))
    )


def summarize(values_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of ``value`` per group."""
    moments = materialize(
        values_df.groupBy(*groups).agg(*_moment_aggregates(col("value")))
    )
    total_count = moments.agg(F.sum("value_count")).first()[0] or 0
    return with_quartiles(
        moments,
        assign_buckets(values_df, estimate_bucket_boundaries(values_df, total_count)),
        groups,
    )


def with_quartiles(
    moments: DataFrame,
    bucketed: DataFrame,
    groups: Sequence[str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add each group's exact quartiles, using its bucketed values and optional bucket ``counts``.

    Spark's ``percentile`` holds a group's distinct values in one task's memory. To avoid that,
    this selects the two values around each quartile by rank and interpolates between them.
    """

    def get_fractional_rank(group_size: Column, quantile: float) -> Column:
        return quantile * (group_size - 1) + 1

    def get_ranks(group_size: Column) -> list[Column]:
        fractional_ranks = [
            get_fractional_rank(group_size, quantile) for quantile in QUARTILES.values()
        ]
        return [*map(floor, fractional_ranks), *map(ceil, fractional_ranks)]

    def interpolate_quantile(quantile: float) -> Column:
        rank = get_fractional_rank(col("value_count"), quantile)
        lower = col("by_rank")[floor(rank)]
        upper = col("by_rank")[ceil(rank)]
        return lower + (rank - floor(rank)) * (upper - lower)

    rank_values_df = (
        select_values_at_ranks(bucketed, groups, get_ranks, counts)
        .groupBy(*groups)
        .agg(map_from_entries(collect_list(struct("rank", "value"))).alias("by_rank"))
    )
    quartiles = [
        interpolate_quantile(quantile).alias(name)
        for name, quantile in QUARTILES.items()
    ]
    return moments.join(rank_values_df, list(groups)).select(
        *groups, "value_count", "mean", "std", "min_value", *quartiles, "max_value"
    )


def sketch_quartiles(
    values_df: DataFrame, groups: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Approximate quartiles in one pass, to within ``rank_error`` times the group size in rank."""
    approx_quartiles = percentile_approx(
        "value", list(QUARTILES.values()), round(1 / rank_error)
    )
    summary_df = (
        coalesce_partitions(values_df)
        .groupBy(*groups)
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            approx_quartiles.alias("quartiles"),
            F.max("value").alias("max_value"),
        )
    )
    quartiles = [
        col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return summary_df.select(
        *groups, "value_count", "min_value", *quartiles, "max_value"
    )


def compute_histograms(
    values_df: DataFrame, groups: Sequence[str], bins: int = 50
) -> DataFrame:
    """Compute an equal-width histogram over each group's ``value`` range, including empty bins."""
    moments = values_df.groupBy(*groups).agg(*_moment_aggregates(col("value")))
    counts = (
        with_bins(values_df, moments, groups, bins)
        .groupBy(*groups, *BIN_COLUMNS)
        .count()
    )
    return filled_histograms(counts, groups, bins)


def with_bins(
    values_df: DataFrame, moments: DataFrame, groups: Sequence[str], bins: int = 50
) -> DataFrame:
    """Add the group's range (``low``, ``high``) and the ``bin_no`` of ``value`` within it."""
    low, high = col("low"), col("high")
    min_value = col("min_value")
    max_value = col("max_value")
    padding = when(min_value == max_value, 0.5).otherwise(0.0)
    bounds = ((min_value - padding).alias("low"), (max_value + padding).alias("high"))
    ranges_df = moments.select(*groups, *bounds)
    bin_index = floor(try_divide(bins * (col("value") - low), high - low))
    joined_df = values_df.join(prepare_lookup(ranges_df), list(groups))
    return joined_df.withColumn("bin_no", least(bin_index, lit(bins - 1)).cast("int"))


def filled_histograms(
    counts: DataFrame, groups: Sequence[str], bins: int = 50
) -> DataFrame:
    """Roll up any ``count`` of :func:`with_bins` rows into zero-filled bins with their edges."""
    low, high, bin_no = map(col, BIN_COLUMNS)
    return (
        counts.groupBy(*groups, *BIN_COLUMNS)
        .agg(F.sum("count").alias("count"))
        .groupBy(*groups, low, high)
        .agg(map_from_entries(collect_list(struct("bin_no", "count"))).alias("counts"))
        .withColumn("bin_no", explode(sequence(lit(0), lit(bins - 1))))
        .select(
            *groups,
            bin_no,
            (low + bin_no * (high - low) / bins).alias("bin_low"),
            (low + (bin_no + 1) * (high - low) / bins).alias("bin_high"),
            coalesce(try_element_at("counts", bin_no), lit(0)).alias("value_count"),
        )
    )


def compute_correlations(
    frame: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are finite."""
    columns = sorted({name for pair in pairs for name in pair})
    pair_indices = literal_array(
        [[columns.index(name) for name in pair] for pair in pairs], "array<int>"
    )
    x, y = col("x"), col("y")
    # Rounding can give a constant column a tiny variance, so compare min and max instead.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clamped = greatest(lit(-1.0), least(lit(1.0), coefficient))
    correlations_df = (
        frame.select(
            array(*(col(name).cast("double") for name in columns)).alias("row")
        )
        .select("row", posexplode(pair_indices).alias("pair_no", "places"))
        .selectExpr("pair_no", "row[places[0]] AS x", "row[places[1]] AS y")
        .filter(is_finite(x) & is_finite(y))
        .groupBy("pair_no")
        .agg(
            F.count("*").alias("pair_rows"),
            when(both_vary, clamped).alias("correlation"),
        )
    )
    pair_names_df = create_local_df(
        frame.sparkSession,
        [(pair_no, *pair) for pair_no, pair in enumerate(pairs)],
        build_schema(pair_no=INT, column_a=STRING, column_b=STRING),
    )
    return (
        pair_names_df.join(correlations_df, "pair_no", "left")
        .drop("pair_no")
        .fillna({"pair_rows": 0})
    )


def correlation_matrix(frame: DataFrame) -> DataFrame:
    """Return :func:`compute_correlations` results for every ordered pair of numeric columns."""
    return full_matrix(compute_correlations(frame, get_numeric_column_pairs(frame)))


def get_numeric_column_pairs(frame: DataFrame) -> list[tuple[str, str]]:
    """Return every unordered pair of numeric columns, including self-pairs."""
    numeric_columns = [
        field.name for field in frame.schema if isinstance(field.dataType, NumericType)
    ]
    return list(combinations_with_replacement(numeric_columns, 2))


def full_matrix(triangle: DataFrame) -> DataFrame:
    """Expand the correlations of unordered pairs into the full symmetric matrix."""
    a = col("column_a")
    b = col("column_b")
    coefficient = col("correlation")
    symmetric_pairs = array(
        struct(a, b), struct(b.alias("column_a"), a.alias("column_b"))
    )
    correlation = when((a == b) & coefficient.isNotNull(), 1.0).otherwise(coefficient)
    return triangle.select(
        explode(array_distinct(symmetric_pairs)).alias("cell"),
        "pair_rows",
        correlation.alias("correlation"),
    ).select("cell.*", "pair_rows", "correlation")


def _rows(frame: DataFrame, condition: Column | None = None) -> Column:
    """Count the original rows of a raw or pre-aggregated log, filtered by ``condition`` if given."""
    weight = col("repeats") if "repeats" in frame.columns else lit(1)
    return coalesce(
        F.sum(weight if condition is None else when(condition, weight)), lit(0)
    )


def _moment_aggregates(value: Column) -> list[Column]:
    return [
        F.count(value).alias("value_count"),
        avg(value).alias("mean"),
        stddev_samp(value).alias("std"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]
