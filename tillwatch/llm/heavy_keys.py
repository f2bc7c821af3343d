"""Skew-aware join for data where a few hot keys may account for a large share of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

MAX_HEAVY_KEYS = 2**18
MIN_HEAVY_ROWS = 2000


def skew_aware_join(
    rows: DataFrame, key_counts: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Inner-join ``rows`` to ``key_counts``, broadcasting hot keys and shuffling only the rest.

    ``key_counts`` must be narrow and materialized, with one row per ``key`` and that key's row
    count in ``count_col``. A hot key has more than ``1 / MAX_HEAVY_KEYS`` of all rows (and more
    than ``MIN_HEAVY_ROWS``), so fewer than ``MAX_HEAVY_KEYS`` keys are broadcast.
    """
    total_rows, max_count = key_counts.agg(F.sum(count_col), F.max(count_col)).first()
    threshold = max((total_rows or 0) // MAX_HEAVY_KEYS, MIN_HEAVY_ROWS)
    if (max_count or 0) <= threshold:
        return rows.join(key_counts, key)
    hot_keys = broadcast(key_counts.filter(col(count_col) > threshold))
    return rows.join(hot_keys, key).unionByName(
        rows.join(hot_keys, key, "left_anti").join(key_counts, key)
    )
