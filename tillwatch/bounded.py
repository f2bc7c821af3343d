"""Size guards for collecting and broadcasting DataFrames."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    concat_ws,
    count,
    from_json,
    lit,
    octet_length,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.session import materialize, get_parallelism

MAX_BROADCAST_BYTES = 64 * 2**20

# Jobs plan their work from a list of calendar dates; this limit covers 100 years.
MAX_DATES = 36_600

# Maximum number of filter values to push down for Parquet row group pruning.
MAX_PUSHED_VALUES = 200


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of ``df``, raising ``ValueError`` if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, with exact size statistics for the optimizer."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build a constant array from a single literal, so long arrays do not bloat the query plan."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def broadcast_if_fits(df: DataFrame, rows: int, text_bytes: int = 0) -> DataFrame:
    """Add a broadcast hint if a flat DataFrame of at most ``rows`` rows fits the size limit."""
    estimated_bytes = rows * 8 * (len(df.columns) + 1) + text_bytes
    return broadcast(df) if estimated_bytes <= MAX_BROADCAST_BYTES else df


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare a lookup table with unique join keys for a join against possibly skewed data.

    The lookup is materialized and its size estimated. A small lookup is broadcast to avoid
    shuffling the other side. A large one gets its own shuffle before the join, which adaptive
    query execution (AQE) requires in order to split skewed partitions.
    """
    lookup_df = materialize(df)
    string_cols = [
        name for name, data_type in lookup_df.dtypes if data_type == "string"
    ]
    row_count, text_bytes = lookup_df.agg(
        count("*"), F.sum(octet_length(concat_ws("", *string_cols)))
    ).first()
    return broadcast_if_fits(lookup_df, row_count, text_bytes or 0)


def collect_pushdown_values(df: DataFrame) -> list | None:
    """Return a single-column DataFrame's values, or None if there are too many to push down."""
    values = [value for (value,) in df.limit(MAX_PUSHED_VALUES + 1).collect()]
    return values if len(values) <= MAX_PUSHED_VALUES else None


def coalesce_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to at most two partitions per core, without a shuffle.

    Top-k and sketch aggregations send one partial result per partition to a single task.
    Coalescing makes that traffic scale with cluster size rather than data size.
    """
    return df.coalesce(2 * get_parallelism(df.sparkSession))
