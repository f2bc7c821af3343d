"""As-of join: match each event to the change in effect at its timestamp.

An inequality join would pair every event with all earlier changes. Instead, both sides share one
sort order, in which a change precedes events with the same timestamp, and each event is matched to
the last preceding change.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    from_json,
    last,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, NumericType, StringType

from tillwatch.bounded import prepare_lookup
from tillwatch.functions.searching import search_sorted
from tillwatch.operators.buckets import get_bucket_count

# Broadcast up to this many changes to avoid shuffling the events.
MAX_SENT_CHANGES = 1024

_SAMPLES_PER_RANGE = 20
_WHOLE_MICROSECONDS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    event_time_col: str,
    change_time_col: str,
    join_keys: Sequence[str] = (),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Join each event to the latest change with ``change_time_col <= event_time_col``.

    Rows must match on ``join_keys``. Among changes with the same timestamp, the one with the
    greatest ``ties`` values is used. Unmatched events get nulls, and a null timestamp or join key
    never matches.
    """
    change_columns = [name for name in changes.columns if name not in join_keys]
    if conflicts := {name.lower() for name in change_columns} & {
        name.lower() for name in events.columns
    }:
        raise ValueError(
            f"events and changes both have the columns {sorted(conflicts)}"
        )
    changes = changes.dropna(subset=[*join_keys, change_time_col])
    rows = _prepare_join_side(
        changes, "change", join_keys, change_time_col, ties
    ).unionByName(
        _prepare_join_side(events, "event", join_keys, event_time_col),
        allowMissingColumns=True,
    )
    rows = rows.select(
        struct(*rows.drop("change", "event").columns).alias("place"), "*"
    )
    change_count = changes.count()
    if change_count <= MAX_SENT_CHANGES:
        joined = _join_by_lookup(rows)
    else:
        joined = _join_by_range_merge(rows, change_count + events.count())
    return joined.select(
        "event.*", *(col("change")[name].alias(name) for name in change_columns)
    )


def _prepare_join_side(
    df: DataFrame,
    name: str,
    join_keys: Sequence[str],
    time: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Pack each row into the struct ``name``, alongside its sort key columns.

    The salt allows rows with the same timestamp to be split across ranges.
    """
    salt_columns = [
        f.name for f in df.schema if isinstance(f.dataType, NumericType | StringType)
    ]
    return df.select(
        struct(*join_keys, lit(0)).alias("by"),
        col(time).alias("time"),
        lit(name == "event").alias("is_event"),
        *(col(tie_col).alias(f"tie_{index}") for index, tie_col in enumerate(ties)),
        xxhash64(time, *salt_columns).alias("salt"),
        struct(*df.columns).alias(name),
    )


def _join_by_lookup(rows: DataFrame) -> DataFrame:
    """Match each event to its change by searching the sorted change keys."""
    changes = rows.filter("NOT is_event")
    numbered_changes = changes.select(
        row_number().over(Window.orderBy("place")).alias("change_no"), "by", "change"
    )
    keyed_rows = rows.withColumn("place", struct("by", "time"))
    change_number = search_sorted(
        col("place"), *_collect_sort_keys(keyed_rows.filter("NOT is_event"), 1)
    )
    events = keyed_rows.filter("is_event").select(
        change_number.alias("change_no"), "by", "event"
    )
    return events.join(prepare_lookup(numbered_changes), ["change_no", "by"], "left")


def _join_by_range_merge(rows: DataFrame, size: int) -> DataFrame:
    """Range-partition both sides by sort key and merge within each range, in a single shuffle.

    Each range starts with a copy of the last preceding change. The boundaries come from a sample,
    which affects only how evenly the ranges are balanced.
    """
    fraction = _SAMPLES_PER_RANGE * get_bucket_count(rows.sparkSession) / size
    sample = rows.select("place").sample(fraction=min(fraction, 1.0), seed=0)
    boundaries, last_range = _collect_sort_keys(sample, _SAMPLES_PER_RANGE)
    ranged_rows = rows.withColumn(
        "range", search_sorted(col("place"), boundaries, last_range)
    )
    last_change = max_by(struct(*rows.columns), "place").alias("last")
    # The unpartitioned window is safe because it holds only one row per range.
    next_range = lead("range", 1, last_range + 1).over(Window.orderBy("range"))
    carried_changes = (
        ranged_rows.filter("NOT is_event")
        .groupBy("range")
        .agg(last_change)
        .withColumn("reached", sequence(col("range") + 1, next_range))
        .select("last.*", explode("reached").alias("range"))
    )
    window = Window.partitionBy("range", "by").orderBy("place")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    effective_change = last("change", ignorenulls=True).over(window)
    return (
        ranged_rows.unionByName(carried_changes)
        .withColumn("change", effective_change)
        .filter("is_event")
    )


def _collect_sort_keys(small_df: DataFrame, stride: int) -> tuple[Column, int]:
    """Return a literal array of every ``stride``-th sort key in ``small_df``, and its length."""
    sort_keys = F.filter(
        sort_array(collect_list("place")), lambda _, index: index % stride == 0
    )
    keys_json, num_keys = small_df.agg(
        to_json(sort_keys, _WHOLE_MICROSECONDS), F.size(sort_keys)
    ).first()
    array_type = ArrayType(small_df.schema["place"].dataType)
    return from_json(lit(keys_json), array_type, _WHOLE_MICROSECONDS), num_keys
