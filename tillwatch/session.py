"""Spark session settings and checkpointing of intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on ids and natural keys rely on adaptive query execution to handle skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression makes building plans five times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch or a retraining run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Without this, a scoring request with duplicate keys falls back to parsing in Python.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tillwatch")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/tillwatch-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_release(df: DataFrame, *cached_dfs: DataFrame) -> DataFrame:
    """Checkpoint ``df``, then unpersist its inputs ``cached_dfs`` and delete its shuffle files.

    Spark otherwise keeps shuffle files until garbage collection, so they accumulate in loops.
    """
    checkpointed_df, rdd = materialize(df), df.rdd
    # Spark cleans up only the dependencies it has resolved; toDebugString() forces resolution.
    rdd.toDebugString()
    for cached_df in cached_dfs:
        cached_df.unpersist(blocking=True)
    rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the number of shuffle partitions."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def task_count(spark: SparkSession, num_rows: int, min_rows: int, max_rows: int) -> int:
    """Return a task count that gives each task roughly ``min_rows`` to ``max_rows`` rows.

    Uses one task per core within those bounds, and a multiple of the core count for larger inputs.
    """
    cores = spark.sparkContext.defaultParallelism
    return min(num_rows // min_rows + 1, cores * (num_rows // (cores * max_rows) + 1))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that stragglers do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
