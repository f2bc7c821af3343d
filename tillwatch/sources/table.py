"""Output tables with atomic writes.

A plain append can leave partial output, and a plain overwrite deletes the old rows before the
new ones are committed. Each write, called a *load*, therefore goes to a new directory::

    <table>/load=000000001/...          appends rows
    <table>/load=000000002-full/...     replaces all earlier data
    <table>/load=000000003-without-7/   drops partition 7 from all earlier data

A load is committed once it has Spark's ``_SUCCESS`` marker. Readers use the committed loads from
the latest full load onwards. Files are never modified or deleted. Concurrent writers are not
supported.
"""

import os.path
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillwatch.bounded import create_local_df
from tillwatch.sources import files, formats

_FULL_LOAD_SUFFIX = "-full"
_DROPPED_PARTITION_MARKER = "-without-"


@dataclass(frozen=True, eq=False)
class Table:
    """A table stored as a directory of immutable loads.

    Attributes:
        schema: The declared schema. If omitted, it is inferred from the written files.
        partition_by: The column that each load is partitioned by.
        base: The table's initial rows. They are read in place, so cloning a large table copies
            no data until it is replaced.
        row_group_bytes: The Parquet row group size, which is the smallest unit a task can read.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition_by: str | None = None
    base: DataFrame | None = None
    file_format: str = "parquet"
    row_group_bytes: int | None = None
    _peaks: dict[str, tuple[str, object]] = field(
        default_factory=dict, init=False, repr=False
    )

    def create(self) -> None:
        """Create the table directory if it does not exist."""
        files.make_folder(self.spark, self.path)

    def is_written(self) -> bool:
        """Return whether any load has been committed."""
        return bool(self.newest_load())

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table. If ``partitions`` is given, only their files are listed and read."""
        loads = self._live_loads()
        base_df = None if loads and loads[0].endswith(_FULL_LOAD_SUFFIX) else self.base
        dropped_partitions = _get_dropped_partitions(loads)
        if partitions is None and not dropped_partitions:
            df = self.read_folders(loads)
        else:
            dirs = self.partition_folders()
            selected_values = list(dirs if partitions is None else partitions)
            df = self.read_folders(
                [d for value in selected_values for d in dirs.get(str(value), ())]
            )
        if base_df is None:
            return df
        inherited_df = formats.conform_to_schema(base_df, self.schema)
        if partitions is not None:
            inherited_df = inherited_df.filter(
                col(self.partition_by).isin(selected_values)
            )
        for value in dropped_partitions:
            inherited_df = inherited_df.filter(
                ~col(self.partition_by).eqNullSafe(value)
            )
        return inherited_df.unionByName(df)

    def newest_load(self) -> str:
        """Return the latest committed load (empty if none), a cursor for :meth:`appended_after`."""
        return next(filter(self._is_finished, reversed(self._started_loads())), "")

    def appended_after(self, start_load: str, end_load: str) -> DataFrame | None:
        """Read the rows appended after ``start_load``, up to and including ``end_load``.

        Returns None if that range includes a full load or a partition drop.
        """
        loads = [
            load
            for load in self._finished_loads(start_load)
            if start_load < load <= end_load
        ]
        return None if any("-" in load for load in loads) else self.read_folders(loads)

    def partition_folders(self) -> dict[str, list[str]]:
        """Map each partition value, as a string, to its directories, oldest first."""
        active_loads = set(self._live_loads())
        dirs_by_value = {}
        dropped_partitions = _get_dropped_partitions(active_loads)
        pattern = f"{os.path.commonprefix(list(active_loads))}*/{self.partition_by}=*"
        for partition_dir in files.list_matching(self.spark, self.path, pattern):
            load = partition_dir.partition("/")[0]
            value = partition_dir.rpartition("=")[2]
            if load in active_loads and load > dropped_partitions.get(value, ""):
                dirs_by_value.setdefault(value, []).append(partition_dir)
        return dirs_by_value

    def read_folders(self, dirs: Sequence[str]) -> DataFrame:
        """Read the given directories, which are relative to the table path."""
        if not dirs:
            if self.schema is None:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            return create_local_df(self.spark, [], self.schema)
        reader = formats.build_reader(self.spark, self.schema, self.file_format)
        df = reader.option("basePath", self.path).load(
            [f"{self.path}/{d}" for d in dirs]
        )
        return (
            df.drop("load")
            if self.schema is None
            else formats.conform_to_schema(df, self.schema)
        )

    def append(self, df: DataFrame, *, clustered: bool = False) -> str:
        """Append rows and return the new load's directory name.

        Set ``clustered`` to skip the shuffle when the rows are already grouped by partition.
        """
        return self._write(df, "", clustered)

    def append_new(
        self, df: DataFrame, keys: Sequence[str], after: str | None = None
    ) -> str:
        """Idempotently append the rows whose key is not already in the table.

        Keys mostly increase, so the scan skips existing keys below the minimum incoming one. Pass
        ``after`` to skip loads up to and including it, if they are known to have none of the keys.
        """
        if after is None:
            existing_df = (
                self.read() if self.base is not None or self.is_written() else None
            )
        else:
            later_loads = [load for load in self._live_loads() if load > after]
            existing_df = self.read_folders(later_loads) if later_loads else None
        if existing_df is not None:
            candidates_df = existing_df.filter(
                col(keys[0]) >= df.agg(F.min(keys[0])).scalar()
            )
            df = df.join(candidates_df.select(*keys), list(keys), "left_anti").select(
                df.columns
            )
        return self.append(df)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may derive from this table, and read it back."""
        self._write(df, _FULL_LOAD_SUFFIX, clustered=False)
        return self.read()

    def drop_partition(self, value: object) -> None:
        """Logically delete one partition without reading or rewriting the others."""
        self._write(
            self.read_folders([]), f"{_DROPPED_PARTITION_MARKER}{value}", clustered=True
        )

    def greatest_ever(self, column: str) -> int | str | None:
        """Return a column's all-time maximum. It is cached, so later calls scan only new loads."""
        last_scanned, max_value = self._peaks.get(column, ("", None))
        new_loads = [
            load for load in self._finished_loads(last_scanned) if load > last_scanned
        ]
        values_df = self.read_folders(new_loads).select(column)
        if self.base is not None and column not in self._peaks:
            values_df = values_df.union(self.base.select(column))
        max_value = max(
            {max_value, values_df.agg(F.max(column)).first()[0]} - {None}, default=None
        )
        self._peaks[column] = max(new_loads, default=last_scanned), max_value
        return max_value

    def high_water_mark(self, column: str) -> int | str | None:
        """Return the all-time maximum of a column that increases monotonically across appends.

        Only the latest loads are scanned. Rows removed by an overwrite still count, so their IDs
        are not reused.
        """
        max_values = []
        for load in filter(self._is_finished, reversed(self._started_loads())):
            max_value = self.read_folders([load]).agg(F.max(column)).first()[0]
            max_values.append(max_value)
            if max_value is not None and not load.endswith(_FULL_LOAD_SUFFIX):
                break
        else:
            if self.base is not None:
                max_values.append(self.base.agg(F.max(column)).first()[0])
        return max(
            (max_value for max_value in max_values if max_value is not None),
            default=None,
        )

    def _write(self, df: DataFrame, suffix: str, clustered: bool) -> str:
        if self.schema is not None:
            df = formats.conform_to_schema(df, self.schema)
        if self.partition_by and not clustered:
            # Rebalancing coalesces small partitions into fewer files and splits skewed ones.
            df = df.hint("rebalance", self.partition_by)
        writer = formats.build_writer(df, self.file_format)
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        if self.row_group_bytes:
            writer = writer.option("parquet.block.size", self.row_group_bytes)
        load = f"load={max(map(_parse_load_number, self._started_loads()), default=0) + 1:09d}{suffix}"
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(f"{self.path}/{load}")
        return load

    def _started_loads(self) -> list[str]:
        return files.list_matching(self.spark, self.path, "load=*")

    def _is_finished(self, load: str) -> bool:
        return files.exists(self.spark, f"{self.path}/{load}/_SUCCESS")

    def _finished_loads(self, start: str) -> list[str]:
        """List committed loads from ``start`` onwards, globbing only their common prefix."""
        prefix = os.path.commonprefix(
            [load for load in self._started_loads() if load >= start]
        )
        if not prefix:
            return []
        markers = files.list_matching(self.spark, self.path, f"{prefix}*/_SUCCESS")
        return [
            load for marker in markers if (load := marker.partition("/")[0]) >= start
        ]

    def _live_loads(self) -> list[str]:
        full_loads = files.list_matching(
            self.spark, self.path, f"load=*{_FULL_LOAD_SUFFIX}"
        )
        return self._finished_loads(
            next(filter(self._is_finished, reversed(full_loads)), "")
        )


def _get_dropped_partitions(loads: Iterable[str]) -> dict[str, str]:
    """Map each dropped partition value to the latest load that dropped it."""
    return {
        load.partition(_DROPPED_PARTITION_MARKER)[2]: load
        for load in sorted(loads)
        if _DROPPED_PARTITION_MARKER in load
    }


def _parse_load_number(load: str) -> int:
    return int(re.match(r"load=(\d+)", load)[1])
