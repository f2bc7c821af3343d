"""Tests that physical plans use scalable join, scan and sort strategies."""

import re
from unittest import mock

import pytest

from tests.support import counted_scans
from tillwatch import bounded
from tillwatch.queries.catalog import all_queries

QUERIES = all_queries()

# Lower the thresholds so Spark treats the sample tables as skewed and too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.files.maxPartitionBytes": "64k",
}


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def as_if_huge(spark):
    for key, value in LARGE_SCALE_CONF.items():
        spark.conf.set(key, value)
    with mock.patch.object(bounded, "MAX_BROADCAST_BYTES", 0):
        yield
    for key in LARGE_SCALE_CONF:
        spark.conf.unset(key)


@pytest.mark.parametrize(
    "name", ["audit_view", "prediction_integrity_check", "resolve_transaction_ids"]
)
def test_skewed_join_partitions_are_split(spark, rough_dir, as_if_huge, name):
    assert "skew=true" in get_final_plan(QUERIES[name](spark, rough_dir))


def test_lookup_table_is_broadcast_only_when_small(spark, as_if_huge):
    df = spark.range(30_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = df.groupBy("key").count()
    assert "skew=true" in get_final_plan(
        df.join(bounded.prepare_lookup(lookup_df), "key", "left")
    )
    with mock.patch.object(bounded, "MAX_BROADCAST_BYTES", 10**6):
        assert "Broadcast" in get_final_plan(
            df.join(bounded.prepare_lookup(lookup_df), "key", "left")
        )
        large_lookup_df = lookup_df.selectExpr("key", "repeat('x', 100) AS text")
        assert "Broadcast" not in get_final_plan(
            df.join(bounded.prepare_lookup(large_lookup_df), "key", "left")
        )


@pytest.mark.parametrize("name", ["drift_ks", "drift_jensen_shannon"])
def test_all_columns_and_pairs_share_one_scan(spark, tiny_dir, name):
    plan = get_final_plan(QUERIES[name](spark, tiny_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_drift_report_counts_log_rows_once(spark, tiny_dir):
    with counted_scans(spark, "transaction_log.parquet") as scans:
        QUERIES["drift_report"](spark, tiny_dir)
    assert sum(scan.endswith("struct<step:int>") for scan in scans) == 1


def test_top_n_limit_is_applied_before_shuffle(spark, tiny_dir):
    assert "TakeOrderedAndProject" in get_final_plan(
        QUERIES["top_unlabeled"](spark, tiny_dir)
    )
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(QUERIES["false_cases"](spark, tiny_dir)),
    )


def test_global_row_numbering_avoids_window_operator(spark, tiny_dir):
    assert "Window" not in get_final_plan(
        QUERIES["pending_non_fraud_list"](spark, tiny_dir)
    )
