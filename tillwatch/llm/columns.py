"""Column expression helpers shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    isnull,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    transform,
    when,
)


def text_or_empty(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    # Referencing the column twice stops the optimizer from inlining the upstream expression.
    return when(isnull(column), "").otherwise(make_valid_utf8(column))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, evaluating the struct only once."""
    temp_col = unique_column_name(df, "record")
    staged_df = df.withColumn(temp_col, struct)
    fields = staged_df.schema[temp_col].dataType.names
    return staged_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima over an array of non-negative integers.

    Each pass doubles the window that an element covers, so the scan takes O(n log n) steps;
    appending to an accumulator would take O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(items: Column) -> Column:
        exponents = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(exponents, items, scan_step)

    return let(values, scan)
