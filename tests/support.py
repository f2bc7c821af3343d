"""Helpers for building small tables and for comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.functions.dates import FIRST_DATE
from tillwatch.learning.boosting import BoostSettings
from tillwatch.schemas import INPUT_TABLES
from tillwatch.sources.table import Table

# Enough trees to learn the simple patterns in the job tests' synthetic data.
FAST_BOOST_SETTINGS = BoostSettings(
    trees=4, max_depth=2, learning_rate=0.5, column_sample=1.0
)
# Train the default 400 trees locally to avoid one Spark job per tree.
FULL_BOOST_SETTINGS = BoostSettings(local_rows=100_000)


def day(offset: int) -> date:
    """Return the date ``offset`` days after the first date of the log."""
    return FIRST_DATE + timedelta(offset)


def make_log_row(log_id: int, **overrides: object) -> dict:
    """Build a valid synthetic log row with ``overrides`` applied."""
    return {
        "log_id": log_id,
        "step": 1,
        "type": "TRANSFER",
        "amount": 10.0,
        "nameorig": "C1",
        "namedest": "C2",
        "isfraud": 0,
        "isflaggedfraud": 0,
    } | overrides


def make_amount_model(threshold: float, weight: float = 2.0) -> dict[str, list[dict]]:
    """Build tables for a single-tree model with log-odds ``weight`` for amounts >= ``threshold``."""
    split = {
        "split_value": threshold,
        "left_node": 1,
        "right_node": 2,
        "missing_node": 1,
    }
    return {
        "model_features": [
            {"feature_name": "amount", "feature_no": 0, "center": 0, "spread": 1}
        ],
        "model_nodes": [
            {"tree_no": 0, "node_no": 0, "feature_name": "amount", **split},
            {"tree_no": 0, "node_no": 1, "leaf_value": -weight},
            {"tree_no": 0, "node_no": 2, "leaf_value": weight},
        ],
    }


def pairwise_auc(labels: Iterable, scores: Iterable[float]) -> float:
    """Compute the exact AUC by comparing every pair of fraud and legitimate rows."""
    is_fraud = np.array(list(labels), bool)
    values = np.array(list(scores))
    return (
        np.sign(np.subtract.outer(values[is_fraud], values[~is_fraud])).mean() + 1
    ) / 2


@contextmanager
def stopped_at(table_name: str, *, after_write: bool = False) -> Iterator[None]:
    """Inject a failure just before or after a table write and assert that the enclosed job fails."""
    original_write = Table._write

    def write_or_fail(table: Table, *args: object, **kwargs: object) -> str:
        if not table.path.endswith(f"/{table_name}"):
            return original_write(table, *args, **kwargs)
        if after_write:
            original_write(table, *args, **kwargs)
        raise InterruptedError("stopped by the test")

    with mock.patch.object(Table, "_write", write_or_fail):
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped by the"
        ):
            yield


@contextmanager
def counted_scans(spark: SparkSession, file_name: str) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with one entry per scan of the file in the block."""
    with _file_scans(spark, file_name, lambda node, _: node.desc()) as scans:
        yield scans


@contextmanager
def scanned_rows(spark: SparkSession, file_name: str) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the row count of each scan of the file."""

    def get_row_count(node: object, metric_values: Mapping[int, str]) -> int:
        metrics = (node.metrics().apply(i) for i in range(node.metrics().size()))
        (metric,) = (m for m in metrics if m.name() == "number of output rows")
        return int(metric_values.get(metric.accumulatorId(), "0").replace(",", ""))

    with _file_scans(spark, file_name, get_row_count) as counts:
        yield counts


@contextmanager
def _file_scans(
    spark: SparkSession, file_name: str, describe: Callable
) -> Iterator[list]:
    store = spark._jsparkSession.sharedState().statusStore()
    scans = []

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return [
            executions.apply(i)
            for i in range(max(executions.size() - 200, 0), executions.size())
        ]

    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    last_execution_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    yield scans
    for execution in get_recent_executions():
        if execution.executionId() > last_execution_id:
            pairs = (
                store.executionMetrics(execution.executionId()).mkString("|").split("|")
            )
            parts = (pair.partition(" -> ") for pair in pairs if pair)
            metric_values = {int(key): value for key, _, value in parts}
            plan_nodes = store.planGraph(execution.executionId()).allNodes()
            for node in (plan_nodes.apply(i) for i in range(plan_nodes.size())):
                if node.desc().startswith("FileScan") and file_name in node.desc():
                    scans.append(describe(node, metric_values))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(
            arrow_table, data_dir / f"{name}.parquet", write_statistics=False
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    # Sort by non-float columns first so that rounding errors cannot misalign rows.
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows, expected_rows = (
        sorted(
            (tuple(row.values()) for row in table.select(sort_columns).to_pylist()),
            key=_sort_key,
        )
        for table in (actual, expected)
    )
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=True)
        if not _is_close(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ in {sort_columns}, first {mismatches[0]}"


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    def get_value_key(value: object) -> tuple:
        if value is None or value != value:
            return (0 if value is None else 2,)
        return (1, repr(value) if isinstance(value, list | dict) else value)

    return tuple(map(get_value_key, row))


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, dict) and isinstance(b, dict):
        return _is_close(list(a.items()), list(b.items()))
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return a == b or (len(a) == len(b) and all(map(_is_close, a, b)))
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=1e-9, abs_tol=1e-10
        )
    return a == b
