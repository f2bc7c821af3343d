"""Read a folder of raw CSV files with line numbers, so errors can be reported by file and line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lower,
    monotonically_increasing_id,
    regexp_replace,
)

from tillwatch.bounded import prepare_lookup
from tillwatch.operators.raw_log import parse_log_lines
from tillwatch.schemas import LOG_COLUMNS, TRANSACTION_LOG
from tillwatch.session import materialize
from tillwatch.sources import formats


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.csv`` files as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are read as parallel splits. A line's number is its position within its split plus
    the line count of the file's earlier splits, so no file has to be read by a single task.

    Raises:
        FileNotFoundError: if the folder contains no CSV files.
    """
    text_df = spark.read.option("pathGlobFilter", "*.csv").text(folder)
    if text_df.isEmpty():
        raise FileNotFoundError(f"no CSV file in {folder}")
    lines = materialize(
        text_df.select(
            col("_metadata.file_name").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    split_offsets = (
        lines.groupBy("file_name", "split_start")
        .agg(count("*").alias("lines"), F.max("place").alias("last_place"))
        .select(
            "file_name",
            "split_start",
            (cumulative_lines - col("last_place")).alias("shift"),
        )
    )
    return lines.join(
        prepare_lookup(split_offsets), ["file_name", "split_start"]
    ).select("file_name", (col("place") + col("shift")).alias("line_no"), "line_text")


def read_csv_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the log from CSV files in parallel splits, with or without a leading ``log_id`` column.

    Raw files have no ``log_id`` and produce the same rows and ids as partitioning them would.

    Raises:
        ValueError: if a raw file's header does not list the log columns in order.
    """
    first_line = spark.read.option("pathGlobFilter", "*.csv").text(folder).first()
    if first_line and first_line.value.lower().split(",") == TRANSACTION_LOG.names:
        strict_options = {
            "multiLine": False,
            "enforceSchema": False,
            "mode": "FAILFAST",
        }
        reader = formats.build_reader(spark, TRANSACTION_LOG, "csv").options(
            **strict_options
        )
        return formats.conform_to_schema(
            reader.load(folder, pathGlobFilter="*.csv"), TRANSACTION_LOG
        )
    lines = read_csv_lines(spark, folder)
    normalized_header = regexp_replace(lower("line_text"), "[^a-z,]", "")
    if invalid_header := lines.filter(
        (col("line_no") == 1) & (normalized_header != ",".join(LOG_COLUMNS))
    ).first():
        raise ValueError(
            f"{invalid_header.file_name} does not start with the header of the log"
        )
    return parse_log_lines(lines).accepted
