"""Binary search in a constant array."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when

_MAX_LINEAR_SEARCH = 16


def search_sorted(value: Column, sorted_array: Column, length: int) -> Column:
    """Count the elements <= ``value`` in an ascending array of size ``length``."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    # For short arrays, a code-generated linear scan is faster than the interpreted binary search.
    if length <= _MAX_LINEAR_SEARCH:
        matches = (
            when(sorted_array[i] <= value, 1).otherwise(0) for i in range(length)
        )
        return sum(matches, lit(0))
    steps = [2**power for power in reversed(range(length.bit_length()))]
    return aggregate(lit(steps), lit(0), advance)
