"""Row numbering and top-k selection without shuffling a whole table or group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from tillwatch.bounded import literal_array, prepare_lookup, coalesce_partitions
from tillwatch.session import materialize

# Spark's top-k merges k rows from every partition in one task, so it only suits small k.
MAX_MERGED_ROWS = 1000

# For larger k, rows are prefiltered by a threshold. It is read at rank _FLOOR_PLACE of a sample
# expected to contain _SAMPLED_LIST_ROWS of the top k rows, so it errs on the low side.
_SAMPLED_LIST_ROWS = 100
_FLOOR_PLACE = 150

# monotonically_increasing_id() stores the partition id above this many bits of row position.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "row_no"
) -> DataFrame:
    """Add a global 1-based bigint row number in the given total order.

    The rows are range-sorted once and materialized to fix the partition boundaries. A row's number
    is then its position within its partition plus the sizes of all preceding partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _POSITION_BITS).cast("int")
    position = col(name).bitwiseAND(2**_POSITION_BITS - 1)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    return sorted_df.withColumn(
        name, literal_array(list(offsets), "bigint")[partition_id] + position
    )


def descending(keys: Sequence[str]) -> list[Column]:
    """Return descending sort expressions for ``keys``, with nulls last."""
    return [desc_nulls_last(key) for key in keys]


def get_top_rows(
    df: DataFrame, keys: Sequence[str], k: int, name: str = "row_no"
) -> DataFrame:
    """Return the top ``k`` rows by descending ``keys``, with a 1-based int row number.

    For large ``k``, only rows at or above an estimated threshold are sorted. If too few qualify,
    this falls back to a full sort, so the result is always exact.
    """
    order_by = descending(keys)
    if k <= MAX_MERGED_ROWS:
        top_df = coalesce_partitions(df).orderBy(*order_by).limit(k)
        return top_df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
    prefilter = _build_top_k_prefilter(df, keys, k)
    numbered_df = number_rows(
        df if prefilter is None else df.filter(prefilter), order_by, name
    )
    if prefilter is not None and numbered_df.count() < k:
        numbered_df = number_rows(df, order_by, name)
    return numbered_df.filter(col(name) <= k).withColumn(name, col(name).cast("int"))


def paginate_rows(
    df: DataFrame,
    keys: Sequence[str],
    limit: int | None = None,
    offset: int = 0,
    name: str = "row_no",
) -> DataFrame:
    """Number rows globally by descending ``keys``, then apply ``offset`` and optional ``limit``."""
    if limit is None:
        numbered_df = number_rows(df, descending(keys), name)
    else:
        numbered_df = get_top_rows(df, keys, offset + limit, name)
    return numbered_df.filter(col(name) > offset).withColumn(
        name, col(name).cast("long")
    )


def get_top_rows_per_group(
    df: DataFrame,
    group: str,
    order_by: Sequence[Column | str],
    k: int,
    name: str = "row_no",
) -> DataFrame:
    """Return the first ``k`` rows for each non-null value of ``group``, numbered from 1."""
    non_null_df = df.filter(col(group).isNotNull())
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark applies a limit this small map-side, so skewed groups shrink before the shuffle.
        window = Window.partitionBy(group).orderBy(*order_by)
        return non_null_df.withColumn(name, F.row_number().over(window)).filter(
            col(name) <= k
        )
    numbered_df = number_rows(non_null_df, [group, *order_by], name)
    group_starts_df = prepare_lookup(
        numbered_df.groupBy(group).agg(F.min(name).alias("group_start"))
    )
    return (
        numbered_df.join(group_starts_df, group)
        .select(*df.columns, (col(name) - col("group_start") + 1).alias(name))
        .filter(col(name) <= k)
    )


def get_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Each map task emits one row per key, regardless of skew."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def _build_top_k_prefilter(df: DataFrame, keys: Sequence[str], k: int) -> Column | None:
    """Build a filter for roughly the top ``1.5 * k`` rows, or return None for smaller inputs."""
    sample_df = df.select(*keys).sample(fraction=_SAMPLED_LIST_ROWS / k, seed=0)
    top_sample = (
        coalesce_partitions(sample_df)
        .orderBy(*descending(keys))
        .limit(_FLOOR_PLACE)
        .toArrow()
    )
    if len(top_sample) < _FLOOR_PLACE:
        return None
    threshold = [
        lit(top_sample[key][-1].as_py()).cast(df.schema[key].dataType) for key in keys
    ]
    threshold_struct = struct(
        *(value.alias(key) for key, value in zip(keys, threshold, strict=True))
    )
    # Also compare the first key on its own to allow predicate pushdown into file scans.
    return (struct(*keys) >= threshold_struct) & (
        threshold[0].isNull() | (col(keys[0]) >= threshold[0])
    )
