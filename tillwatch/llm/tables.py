"""Read the corpus tables and persist intermediate tables so that they survive executor loss."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.bounded import broadcast_if_fits
from tillwatch.session import scratch_folder
from tillwatch.sources import files
from tillwatch.sources.inputs import input_path

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

_SMALL_TABLE_BYTES = 2**25


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet`` with its declared schema.

    Text processing is CPU-intensive, so a table too small for Spark to split is repartitioned
    across all cores.
    """
    path = input_path(data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.read.schema(CORPUS_TABLES[name]).parquet(path)
    is_small = (
        len(df.inputFiles()) < num_cores
        and files.size_in_bytes(spark, path) < _SMALL_TABLE_BYTES
    )
    return df.repartition(num_cores) if is_small else df


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch directory as Parquet and read it back.

    Unlike a checkpoint, the copy is compressed, supports column pruning and has accurate size
    statistics, which the optimizer can use to plan the next join.
    """
    spark = df.sparkSession
    path = scratch_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def prepare_ids_for_join(ids: DataFrame) -> DataFrame:
    """Materialize numeric rows for a join, broadcasting them if small to avoid shuffling texts."""
    stored_ids = stored(ids)
    return broadcast_if_fits(stored_ids, stored_ids.count())
