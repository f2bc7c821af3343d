"""Apply NumPy and Python functions to a column in slices of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 2**18
_ROW_OVERHEAD = 32


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split a string or binary array at row boundaries into slices of about ``SLICE_BYTES``."""
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD
    )
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
    for start, end in pairwise([0, *split_points, len(values)]):
        if end > start:
            yield values[start:end]


def map_slices(
    column: Column, func: Callable[[pa.Array], pa.Array | list], return_type: str
) -> Column:
    """Apply ``func`` to slices of ``column`` in an Arrow UDF. It must return one value per row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                result = func(batch_slice)
                is_list = isinstance(result, list)
                yield (
                    pa.array(result, arrow_type) if is_list else result.cast(arrow_type)
                )

    # Marked nondeterministic so the optimizer does not rerun the UDF for a filter on its result.
    return arrow_udf(apply_to_slices, spark_type).asNondeterministic()(column)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into a single array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first
