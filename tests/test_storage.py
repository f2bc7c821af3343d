"""Tests for tables, snapshots and file sources: round trips and atomic writes."""

import math
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, day, make_df, make_log_row, collect_sorted
from tillwatch.bounded import create_local_df
from tillwatch.operators.ledger import assign_ingest_dates
from tillwatch.schemas import INT, LONG, TRANSACTION_LOG, TRANSACTIONS, build_schema
from tillwatch.session import get_checkpoint_dir
from tillwatch.sources import files
from tillwatch.sources.csv_folder import read_csv_lines
from tillwatch.sources.inputs import read_source
from tillwatch.sources.snapshots import SnapshotStore
from tillwatch.sources.table import Table

PAIR_SCHEMA = build_schema(id=LONG, part=INT)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_df(spark, rows, PAIR_SCHEMA)


@pytest.fixture
def table(spark, tmp_path, pairs):
    return Table(
        spark, str(tmp_path / "table"), PAIR_SCHEMA, "part", base=pairs((1, 1))
    )


def test_append_extends_base_and_replace_overwrites_all_rows(table, pairs):
    table.append(pairs((2, 1), (3, None), (4, 2)))
    table.append_new(pairs((1, 9), (5, 2)), ["id"])
    assert collect_sorted(table.read()) == [(1, 1), (2, 1), (3, None), (4, 2), (5, 2)]
    assert collect_sorted(table.read([1, 7])) == [(1, 1), (2, 1)]
    table.replace(table.read().filter("id = 2"))
    assert collect_sorted(table.read()) == [(2, 1)]
    assert list(table.partition_folders()) == ["1"]


def test_append_new_skips_existing_keys_in_any_order(table, pairs):
    for ids in ([7, 9], [], [9, 12], [3, 7], [1, 3, 12]):
        table.append_new(pairs(*((row_id, 1) for row_id in ids)), ["id"])
    assert collect_sorted(table.read(), "id") == [(1,), (3,), (7,), (9,), (12,)]


def test_read_does_not_list_files_in_superseded_loads(table, pairs):
    table.append(pairs((2, 1)))
    table.replace(table.read())
    list_matching, listed = files.list_matching, []

    def list_matching_spy(*args):
        listed.extend(paths := list_matching(*args))
        return paths

    with mock.patch.object(files, "list_matching", list_matching_spy):
        assert collect_sorted(table.read([1])) == [(1, 1), (2, 1)]
    assert {path.partition("/")[0] for path in listed if "/" in path} == {
        table.newest_load()
    }


def test_compact_merges_quarantine_into_single_load(warehouse, pairs):
    quarantine = warehouse.quarantine("pairs")
    for row_id in (1, 2):
        quarantine.append_new(pairs((row_id, 1)), ["id"])
    warehouse.compact()
    assert collect_sorted(quarantine.read()) == [(1, 1), (2, 1)]
    assert all(
        quarantine.newest_load() in path for path in quarantine.read().inputFiles()
    )


def test_high_water_mark_is_preserved_after_replace(table, pairs):
    assert table.high_water_mark("id") == 1
    table.append(pairs((8, 1)))
    table.append(pairs())
    table.replace(pairs((1, 1)))
    assert table.high_water_mark("id") == 8


def test_dropped_partition_can_be_reloaded(table, pairs):
    table.append(pairs((2, 1), (3, None), (9, 2)))
    first_load = table.newest_load()
    table.drop_partition(1)
    assert collect_sorted(table.read()) == [(3, None), (9, 2)]
    backfill_load = table.append(pairs((5, 1)))
    assert collect_sorted(table.read([1])) == [(5, 1)] and table.read().count() == 3
    assert collect_sorted(table.appended_after("", first_load), "id") == [
        (2,),
        (3,),
        (9,),
    ]
    assert table.appended_after(first_load, backfill_load) is None
    assert table.greatest_ever("id") == 9
    table.append(pairs((11, 1)))
    assert table.greatest_ever("id") == 11


def test_read_ignores_uncommitted_writes(spark, table, pairs):
    failing_df = spark.range(2).selectExpr(
        "id", "int(raise_error('made-up failure')) AS part"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    writer = pairs((7, 1)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.partitionBy("part").parquet(f"{table.path}/load=000000005-full")
    table.append(pairs((2, 1)))
    assert (
        collect_sorted(table.read())
        == collect_sorted(table.read([1]))
        == [(1, 1), (2, 1)]
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_snapshots_round_trip_edge_case_values(spark, tmp_path, file_format):
    # Synthetic account names covering values that commonly break CSV parsing.
    names = [' a, "b" ', "\t#x\\", "two\nlines", "a\r\nb", "送金", '"', "null", None]
    amounts = [math.nan, math.inf, -math.inf, 5e-324, 0.1 + 0.2, 1e300, -1.0, None]
    rows = [
        make_log_row(log_id, nameorig=name, amount=amount)
        for log_id, (name, amount) in enumerate(zip(names, amounts, strict=True))
    ]
    input_df = assign_ingest_dates(make_df(spark, TRANSACTION_LOG, rows))
    store = SnapshotStore(spark, str(tmp_path))
    store.write(input_df, [file_format])
    assert_same_rows(
        store.read_latest().select(input_df.columns).toArrow(), input_df.toArrow()
    )


def test_read_latest_returns_newest_valid_parquet_snapshot(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    assert store.read_latest().isEmpty()

    def write_snapshot(log_id, step, file_format):
        df = make_df(spark, TRANSACTION_LOG, [make_log_row(log_id, step=step)])
        store.write(assign_ingest_dates(df), [file_format])

    write_snapshot(1, 1, "parquet")
    write_snapshot(2, 25, "parquet")
    write_snapshot(3, 25, "parquet")
    write_snapshot(4, 49, "csv")
    for invalid_date in ("2025-13-45", "latest"):
        (
            tmp_path / "parquet" / "load=000000001" / f"ingest_date={invalid_date}"
        ).mkdir()
    assert collect_sorted(store.read_latest(), "log_id", "file_format") == [
        (3, "parquet")
    ]
    assert store.dates() == [day(0), day(1), day(2)]
    assert collect_sorted(store.read([*store.dates(), day(9)]), "log_id") == [
        (1,),
        (3,),
        (4,),
    ]
    header = next(tmp_path.glob("csv/*/*/*.csv")).read_text().splitlines()[0]
    assert header.startswith("log_id,step,type,amount,nameOrig,oldbalanceOrg")


def test_csv_lines_are_numbered_across_splits(spark, tmp_path):
    (tmp_path / "old.csv.tmp").write_text("leftover\n")
    with pytest.raises(FileNotFoundError):
        read_csv_lines(spark, str(tmp_path))
    contents = {
        "a.csv": [str(n) if n % 7 else "" for n in range(1, 2001)],
        "b.csv": ["x", "y"],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        lines = read_csv_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (name, *line) for name, text in contents.items() for line in enumerate(text, 1)
    ]
    assert collect_sorted(lines) == expected


def test_catalog_table_is_cast_to_declared_schema(spark):
    master_df = spark.sql(
        "SELECT 7 AS id, 'C1' AS nameOrig, 1 AS isFraud, 'x' AS extra"
    )
    master_df.createOrReplaceTempView("other_master")
    df = read_source(spark, TRANSACTIONS, "other_master", "table")
    assert df.dtypes == [(f.name, f.dataType.simpleString()) for f in TRANSACTIONS]
    assert collect_sorted(df, "id", "nameorig", "isfraud", "step") == [
        (7, "C1", True, None)
    ]


def test_checkpoint_dir_is_required_unless_session_is_local():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
    session.sparkContext.master = "local[2]"
    assert Path(get_checkpoint_dir(session)).is_dir()
    session.conf.get.return_value = "hdfs:///shared"
    assert get_checkpoint_dir(session) == "hdfs:///shared"


def test_single_date_snapshot_is_split_into_multiple_row_groups(spark, tmp_path):
    df = spark.range(150_000, numPartitions=1).selectExpr(
        "id AS log_id", "1 AS step", "sha2(string(id), 256) AS nameorig"
    )
    store = SnapshotStore(spark, str(tmp_path))
    assert store.write(assign_ingest_dates(df), ["parquet"]).count() == 150_000
    assert (
        sum(
            pq.read_metadata(file).num_row_groups
            for file in tmp_path.rglob("*.parquet")
        )
        > 1
    )
