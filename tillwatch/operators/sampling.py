"""Deterministic, exact-size splits and samples that avoid a global sort.

``key`` names a unique integer column. Row selection depends only on the key and the seed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from tillwatch.bounded import collect_bounded, prepare_lookup
from tillwatch.functions.draws import DEFAULT_SEED, random_bits, random_uniform
from tillwatch.operators.buckets import get_bucket_count, select_values_at_ranks

HOLDOUT_FRACTION = 0.2

_MAX_CLASSES = 100
_SALTS_PER_KEPT_ROW = 4


def random_holdout(
    key: str, fraction: float = HOLDOUT_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate that selects each row independently with probability ``fraction``."""
    return random_uniform(col(key), seed, "holdout") < fraction


def stratified_holdout(
    df: DataFrame,
    key: str,
    label_col: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a predicate selecting exactly ``round(fraction * n)`` of n rows per non-null label."""
    random_value = random_bits(col(key), seed, "holdout")
    cutoffs = _get_draws_at_rank(
        df, random_value, [label_col], lambda n: F.round(fraction * n).cast("long")
    )
    is_holdout = lit(False)
    for cutoff in cutoffs:
        is_holdout |= (col(label_col) == cutoff[label_col]) & (
            random_value <= cutoff["value"]
        )
    return is_holdout


def exact_sample(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer."""
    if size == 0:
        return df.limit(0)
    random_value = random_bits(col(key), seed, "sample")
    cutoffs = _get_draws_at_rank(df, random_value, [], lambda _: lit(size))
    return df.filter(random_value <= cutoffs[0]["value"]) if cutoffs else df


def get_earliest_per_group(
    df: DataFrame, group_col: str, key: str, n: int
) -> DataFrame:
    """Return the ``n`` rows with the lowest keys in each non-null group, numbered by ``row_no``.

    Each group is salted, and only the minimum key per salt is shuffled. The ``n``-th smallest of
    these is a tight upper bound on the selected keys. Filtering on it keeps the final sort small,
    even for a skewed group that contains most of the table.
    """
    salt = pmod(xxhash64(key), lit(_SALTS_PER_KEPT_ROW * max(n, 1)))
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(key))
    non_null_df = df.filter(col(group_col).isNotNull())
    upper_bounds = (
        non_null_df.groupBy(group_col, salt)
        .agg(F.min(key).alias(key))
        .select(group_col, col(key).alias("ceiling"), row_number.alias("row_no"))
        .filter(col("row_no") == n)
        .drop("row_no")
    )
    return (
        non_null_df.join(prepare_lookup(upper_bounds), group_col, "left")
        .filter(col("ceiling").isNull() | (col(key) <= col("ceiling")))
        .select(*df.columns, row_number.alias("row_no"))
        .filter(col("row_no") <= n)
    )


def _get_draws_at_rank(
    df: DataFrame,
    random_value: Column,
    group_cols: Sequence[str],
    rank_fn: Callable[[Column], Column],
) -> list[Row]:
    """Return each group's random value at a rank. Values are uniform, so bucket by high bits."""
    bucket_bits = get_bucket_count(df.sparkSession).bit_length()
    bucketed_df = df.select(
        *group_cols,
        random_value.alias("value"),
        shiftright(random_value, 64 - bucket_bits).alias("bucket")
    )
    selected_df = select_values_at_ranks(
        bucketed_df, group_cols, lambda n: [rank_fn(n)]
    )
    return collect_bounded(selected_df, _MAX_CLASSES, "classes")
