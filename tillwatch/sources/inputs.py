"""Read the input tables with their declared schemas, in batch or streaming mode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillwatch.schemas import INPUT_TABLES
from tillwatch.sources.formats import conform_to_schema

# Cap the micro-batch size so that a stream with a large backlog commits progress incrementally.
BYTES_PER_BATCH = 2**38


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table ``<data_dir>/<table_name>.parquet``, which may be one file or a folder."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_source(
    spark: SparkSession,
    schema: StructType,
    location: str,
    source_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a table from any Spark data source and apply the given schema.

    ``location`` is a table name for the formats ``table`` (the session's catalog) and ``jdbc``,
    and a path otherwise. ``options`` are passed to Spark's reader; a large JDBC table needs
    ``partitionColumn``, its bounds and ``numPartitions`` in order to be read in parallel.
    """
    reader = spark.read.options(**options)
    if source_format == "table":
        return conform_to_schema(reader.table(location), schema)
    if source_format == "jdbc":
        return conform_to_schema(
            reader.format("jdbc").option("dbtable", location).load(), schema
        )
    return (
        reader.format(source_format).schema(schema).load(location).select(schema.names)
    )


def with_source_file(df: DataFrame) -> DataFrame:
    """Add ``source_file``, the input file path of each row in a file scan or file stream."""
    return df.withColumn("source_file", col("_metadata.file_path"))


def stream_files(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and new Parquet files at ``location`` as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    # Include late files: by default, Spark skips any file over a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(location)


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream."""
    # A file stream accepts a single file only as a glob pattern, hence the braces.
    pattern = f"{data_dir}/{{{table_name}.parquet}}"
    return stream_files(spark, pattern, INPUT_TABLES[table_name], files_per_batch)
