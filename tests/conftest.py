"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tillwatch.schemas import INPUT_TABLES, LOG_COLUMNS
from tillwatch.session import build_session
from tillwatch.sources.warehouse import Warehouse

_NULLABLE_COLUMNS = {
    "transaction_log": LOG_COLUMNS,
    "all_transactions": (*LOG_COLUMNS, "ingest_date", "source_file", "created_at"),
    "predictions": ("actual_label", "created_at"),
    "validation_scores": ("incumbent_proba",),
    "model_nodes": INPUT_TABLES["model_nodes"].names[2:],
}
_SKEWED_COLUMNS = {
    "transaction_log": LOG_COLUMNS,
    "all_transactions": (*LOG_COLUMNS, "ingest_date", "created_at"),
    "predictions": ("transaction_id", "predict_proba", "prediction_time"),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with one far from UTC.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles exercise cross-partition logic."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def _data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write shuffled sample tables with injected nulls and a third of the rows on one hot key."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for name in INPUT_TABLES:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        table = table.take(rng.permutation(len(table)))
        columns = dict(zip(table.column_names, table.columns, strict=True))
        for column in _NULLABLE_COLUMNS.get(name, ()):
            columns[column] = pc.if_else(
                rng.random(len(table)) < 0.02, None, columns[column]
            )
        skew_mask = rng.random(len(table)) < 1 / 3
        for column in _SKEWED_COLUMNS.get(name, ()):
            columns[column] = pc.if_else(skew_mask, columns[column][0], columns[column])
        path = output_dir / f"{name}.parquet"
        pq.write_table(
            pa.table(columns), path, row_group_size=1000, write_statistics=False
        )
    return str(output_dir)
