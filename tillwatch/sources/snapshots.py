"""Daily snapshots of the transaction log, stored as Snappy Parquet and as CSV with headers."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.schemas import DATE, TRANSACTION_LOG, build_schema
from tillwatch.sources.inputs import with_source_file
from tillwatch.sources.table import Table

SNAPSHOT_ROWS = build_schema(TRANSACTION_LOG, ingest_date=DATE)

# Listed in order of read preference.
FILE_FORMATS = ("parquet", "csv")

# Jobs read one or two dates at a time. Small row groups let even one file be read in parallel.
_ROW_GROUP_BYTES = 4 * 2**20


class SnapshotStore:
    """One snapshot per date and file format, in folders named ``ingest_date=YYYY-MM-DD``.

    Writing a date again supersedes its snapshot and leaves the other dates alone.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        make_table = partial(Table, spark, row_group_bytes=_ROW_GROUP_BYTES)
        self._tables = [
            make_table(f"{path}/{fmt}", SNAPSHOT_ROWS, "ingest_date", file_format=fmt)
            for fmt in FILE_FORMATS
        ]

    def write(
        self, df: DataFrame, file_formats: Sequence[str] = FILE_FORMATS
    ) -> DataFrame:
        """Write a snapshot for each date in ``df`` and return the rows from the preferred format.

        Only that format requires a shuffle; the other is copied from its files.
        """
        primary, *replicas = (
            table for table in self._tables if table.file_format in file_formats
        )
        written_df = primary.read_folders([primary.append(df)])
        for table in replicas:
            table.append(written_df, clustered=True)
        return written_df

    def dates(self) -> list[date]:
        """Return all dates with a snapshot in any format, in ascending order."""
        return sorted(
            {
                day
                for table in self._tables
                for day in _get_latest_partition_folders(table)
            }
        )

    def latest_date(self) -> date | None:
        """Return the latest date in the preferred format, falling back to the next if empty."""
        for table in self._tables:
            if dirs_by_date := _get_latest_partition_folders(table):
                return max(dirs_by_date)
        return None

    def read(self, dates: Iterable[date]) -> DataFrame:
        """Read the existing snapshots for ``dates``, adding ``file_format`` and ``source_file``."""
        remaining_dates, dfs = set(dates), []
        for table in self._tables:
            dirs_by_date = _get_latest_partition_folders(table)
            paths = [
                dirs_by_date[day]
                for day in sorted(remaining_dates & dirs_by_date.keys())
            ]
            df = table.read_folders(paths).withColumn(
                "file_format", lit(table.file_format)
            )
            dfs.append(with_source_file(df) if paths else df)
            remaining_dates -= dirs_by_date.keys()
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    def read_latest(self) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame if there is none."""
        latest = self.latest_date()
        return self.read([latest] if latest else [])


def _get_latest_partition_folders(table: Table) -> dict[date, str]:
    """Map each date to its latest partition directory, skipping values that are not valid dates."""
    dirs_by_date = {}
    for partition_value, partition_dirs in table.partition_folders().items():
        try:
            dirs_by_date[date.fromisoformat(partition_value)] = partition_dirs[-1]
        except ValueError:
            continue
    return dirs_by_date
