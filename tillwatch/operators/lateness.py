"""Measure late-arriving log rows to help choose the watermark delay for closing a day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from tillwatch.functions.dates import STEPS_PER_DAY, day_of_step
from tillwatch.functions.labels import flag_is_set
from tillwatch.operators.as_of import as_of_join
from tillwatch.session import materialize


def with_hours_late(log_df: DataFrame) -> DataFrame:
    """Add ``hours_late``: how far the high-water mark was past the end of a row's day on arrival.

    The high-water mark is the latest step seen so far. ``hours_late`` is negative for a row that
    arrived before its day ended. Rows with a null step are dropped.
    """
    events_df = log_df.filter(col("step").isNotNull())
    first_seen_df = events_df.groupBy(col("step").alias("latest_step")).agg(
        F.min("log_id").alias("since_id")
    )
    # This unpartitioned window holds only one row per hour.
    is_advance = col("latest_step") == F.max("latest_step").over(
        Window.orderBy("since_id")
    )
    high_water_marks_df = (
        first_seen_df.withColumn("is_advance", is_advance)
        .filter("is_advance")
        .drop("is_advance")
    )
    joined_df = as_of_join(
        events_df, materialize(high_water_marks_df), "log_id", "since_id"
    )
    next_day_first_step = (
        STEPS_PER_DAY * (day_of_step(col("step")).cast("long") + 1) + 1
    )
    return joined_df.select(
        *log_df.columns, (col("latest_step") - next_day_first_step).alias("hours_late")
    )


def compute_delay_profile(log_df: DataFrame) -> DataFrame:
    """Count ``late_rows`` and ``late_frauds`` if each day closed ``delay_hours`` after its end.

    Only delays beyond which the counts drop are listed. The counts are an upper bound for a
    streaming job, which only closes a day between batches.
    """
    hourly_df = (
        with_hours_late(log_df.select("log_id", "step", "isfraud"))
        .filter("hours_late >= 0")
        .groupBy(col("hours_late").alias("delay_hours"))
        .agg(
            count("*").alias("late_rows"),
            count_if(flag_is_set(col("isfraud"))).alias("late_frauds"),
        )
    )
    # This unpartitioned window holds only one row per hour.
    cumulative_window = Window.orderBy(desc("delay_hours"))
    count_columns = hourly_df.columns[1:]
    return hourly_df.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in count_columns}
    )
