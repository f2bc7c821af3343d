"""Replay a stored log as a stream in arrival order, one delivery (micro-batch) at a time.

The watermark depends on arrival order, so a backlog processed in a single batch has no late rows.
A new delivery starts at each row whose date is later than that of all preceding rows.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillwatch.bounded import MAX_DATES, collect_bounded, literal_array
from tillwatch.functions.dates import day_of_step
from tillwatch.functions.searching import search_sorted
from tillwatch.session import get_parallelism, scratch_folder
from tillwatch.sources import files
from tillwatch.sources.inputs import stream_files


def with_delivery_number(log_df: DataFrame) -> DataFrame:
    """Drop rows with a null step and add a 1-based ``delivery`` number."""
    df = log_df.filter(col("step").isNotNull())
    min_ids_df = df.groupBy(day_of_step(col("step"))).agg(F.min("log_id"))
    start_ids: list[int] = []
    for _, log_id in sorted(
        collect_bounded(min_ids_df, MAX_DATES, "dates"), reverse=True
    ):
        if not start_ids or log_id < start_ids[-1]:
            start_ids.append(log_id)
    boundaries = literal_array(start_ids[::-1], "long")
    return df.withColumn(
        "delivery", search_sorted(col("log_id"), boundaries, len(start_ids))
    )


def replay_log(
    log_df: DataFrame,
    source_dir: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
) -> None:
    """Replay the log through the query ``start_query`` builds from a stream and trigger interval.

    The log is written once, without a shuffle, to a staging directory next to ``source_dir``. Each
    delivery is then moved in atomically by renaming its directory, so it forms one micro-batch
    regardless of file count. If interrupted, call again to resume with the remaining deliveries.
    """
    spark = log_df.sparkSession
    staging_dir = f"{source_dir}-{uuid.uuid4().hex}"
    files.make_folder(spark, source_dir)
    num_delivered = len(files.list_matching(spark, source_dir, "[0-9]*"))
    pending_df = with_delivery_number(log_df).filter(col("delivery") > num_delivered)
    pending_df.write.partitionBy("delivery").parquet(staging_dir)
    num_pending = len(files.list_matching(spark, staging_dir, "delivery=*"))
    stream_df = spark.readStream.schema(log_df.schema).parquet(
        source_dir, recursiveFileLookup=True
    )
    query = start_query(stream_df, "0 seconds")
    try:
        query.processAllAvailable()
        for delivery in range(num_delivered + 1, num_delivered + num_pending + 1):
            files.rename(
                spark, f"{staging_dir}/delivery={delivery}", f"{source_dir}/{delivery}"
            )
            query.processAllAvailable()
    finally:
        query.stop()


def stream_in_batches(log_df: DataFrame, num_batches: int = 2) -> DataFrame:
    """Stream the log from files range-partitioned by ``log_id``, to checkpoint between batches."""
    spark = log_df.sparkSession
    source_dir = scratch_folder(spark)
    files_per_batch = max(get_parallelism(spark) // num_batches, 1)
    log_df.repartitionByRange(num_batches * files_per_batch, "log_id").write.parquet(
        source_dir
    )
    return stream_files(spark, source_dir, log_df.schema, files_per_batch)
