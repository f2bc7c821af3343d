"""A Parquet table in the Spark catalog, bucketed for joins and lookups by ID."""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, pmod
from pyspark.sql.types import StructType

from tillwatch.operators.tallies import Tally
from tillwatch.sources import files
from tillwatch.sources.formats import conform_to_schema

# Number of candidate Bloom filter sizes, halving from the maximum. Parquet picks the best fit.
_BLOOM_FILTER_CANDIDATES = 11


class Partition(NamedTuple):
    """A partition key: load number and ingest date, formatted as in the directory name."""

    load_no: int
    ingest_date: str


@dataclass(frozen=True)
class NamedTable:
    """An external table partitioned by ``load_no`` and ``ingest_date``.

    Rows are bucketed and sorted by ``key``. Tables with the same bucket count join on their keys
    without a shuffle, and filters on the key use bucket pruning. SQL queries see only partitions
    registered in the catalog, so adding or dropping a partition is a metadata-only operation.

    Attributes:
        schema: The table schema, including ``ingest_date``.
        searched: Columns with Bloom filters, which let scans skip files that lack a value.
    """

    spark: SparkSession
    name: str
    path: str
    schema: StructType
    key: str
    buckets: int
    searched: Sequence[str]

    def create(self) -> None:
        """Create the table if missing. An existing one must have the same path and bucket count."""
        columns_ddl = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}, load_no bigint) USING parquet
            PARTITIONED BY (load_no, ingest_date)
            CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS
            LOCATION {to_sql_literal(self.path)} COMMENT {to_sql_literal(self._description)}"""
        )
        if self.spark.catalog.getTable(self.name).description != self._description:
            raise ValueError(f"{self.name} exists, and is not: {self._description}")

    def read(self) -> DataFrame:
        """Read the partitions that are registered when the DataFrame is evaluated."""
        return self.spark.table(self.name).select(self.schema.names)

    def read_load(self, load_no: int) -> DataFrame:
        """Read one load, whether or not its partitions are registered."""
        return self.spark.read.schema(self.schema).parquet(self._load_path(load_no))

    def write_load(
        self, load_no: int, df: DataFrame, predicate: Column
    ) -> tuple[int, int]:
        """Write matching rows to unregistered partitions and return (written, rejected) counts."""
        bucket = pmod(F.hash(self.key), lit(self.buckets))
        # One task per date and bucket limits the file count; rebalancing splits skewed partitions.
        rebalanced_df = df.withColumn("bucket", bucket).hint(
            "rebalance", "ingest_date", "bucket"
        )
        metrics = Tally(written=count_if(predicate), offered=count("*"))
        options = {"parquet.bloom.filter.adaptive.enabled": "true"}
        for column in self.searched:
            options[f"parquet.bloom.filter.enabled#{column}"] = "true"
            options[f"parquet.bloom.filter.candidates.number#{column}"] = str(
                _BLOOM_FILTER_CANDIDATES
            )
        # Bucketed writes require a table. Dropping an external table leaves its files in place.
        staging_table = f"{self.name}_{uuid.uuid4().hex}"
        writer = conform_to_schema(
            metrics.on(rebalanced_df).filter(predicate), self.schema
        ).write.format("parquet")
        writer.partitionBy("ingest_date").bucketBy(self.buckets, self.key).sortBy(
            self.key
        )
        writer.options(**options, path=self._load_path(load_no)).saveAsTable(
            staging_table
        )
        self.spark.sql(f"DROP TABLE {staging_table}")
        counts = metrics.values()
        return counts["written"], counts["offered"] - counts["written"]

    def last_load_no(self) -> int:
        """Return the highest load number in use, including incomplete loads."""
        load_dirs = files.list_matching(self.spark, self.path, "load_no=*")
        return max(
            (int(load_dir.partition("=")[2]) for load_dir in load_dirs), default=0
        )

    def stored(self) -> set[Partition]:
        """Return the partitions that exist in storage."""
        partition_dirs = files.list_matching(
            self.spark, self.path, "load_no=*/ingest_date=*"
        )
        return set(map(_parse_partition, partition_dirs))

    def shown(self) -> set[Partition]:
        """Return the partitions registered in the catalog."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {_parse_partition(partition_dir) for (partition_dir,) in partition_rows}

    def show(self, partitions: Collection[Partition]) -> None:
        """Register partitions in the catalog, making them visible to queries."""
        if partitions:
            self._alter(
                "ADD IF NOT EXISTS "
                + " ".join(map(_build_partition_clause, partitions))
            )

    def hide(self, partitions: Collection[Partition]) -> None:
        """Drop partitions from the catalog without deleting their files."""
        if partitions:
            self._alter(
                "DROP IF EXISTS " + ", ".join(map(_build_partition_clause, partitions))
            )

    @property
    def _description(self) -> str:
        return f"{self.buckets} buckets in {self.path}"

    def _load_path(self, load_no: int) -> str:
        return f"{self.path}/load_no={load_no}"

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


def to_sql_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _parse_partition(folder: str) -> Partition:
    load_no, ingest_date = (segment.partition("=")[2] for segment in folder.split("/"))
    return Partition(int(load_no), ingest_date)


def _build_partition_clause(part: Partition) -> str:
    return f"PARTITION (load_no = {part.load_no}, ingest_date = {to_sql_literal(part.ingest_date)})"
