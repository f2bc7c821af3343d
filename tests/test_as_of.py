"""Tests for the as-of join against a brute-force search of all changes."""

from datetime import UTC, datetime, timedelta
from random import Random
from unittest import mock

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import collect_sorted
from tests.test_physical_plans import get_final_plan
from tillwatch.operators import as_of
from tillwatch.operators.as_of import as_of_join
from tillwatch.queries.evaluation import prediction_lineage

START = datetime(2025, 11, 2, 8, 59, 59, 999_900, UTC)


@pytest.fixture(params=[0, 10**6], ids=["merged", "sent"])
def either_plan(request):
    with mock.patch.object(as_of, "MAX_SENT_CHANGES", request.param):
        yield


@pytest.mark.parametrize("by", [[], ["account"]])
def test_matches_latest_change_at_or_before_event_time(
    spark, many_partitions, either_plan, by
):
    rng = Random(1)

    def make_row(row_id):
        """Generate a row, skewed so that a third of the rows share one account and timestamp."""
        if row_id % 3 == 0:
            return row_id, "hot", START + timedelta(microseconds=100)
        timestamp = START + timedelta(microseconds=rng.randrange(200))
        return (
            row_id,
            rng.choice(["hot", "", "é", None]),
            timestamp if row_id % 17 else None,
        )

    events = [make_row(n) for n in range(3000)]
    changes = [make_row(n) for n in range(300)]
    joined_df = as_of_join(
        spark.createDataFrame(events, "event long, account string, time timestamp"),
        spark.createDataFrame(
            changes, "change long, account string, place timestamp"
        ).drop(*({"account"} - set(by))),
        "time",
        "place",
        by,
        ["change"],
    )

    def find_latest_change(account, event_time):
        candidates = (
            change
            for change in changes
            if event_time and change[2] and change[2] <= event_time
        )
        matches = (
            change
            for change in candidates
            if not by or (account is not None and change[1] == account)
        )
        return max(
            ((valid_from, change_id) for change_id, _, valid_from in matches),
            default=(None, None),
        )[1]

    assert collect_sorted(joined_df, "event", "change") == [
        (n, find_latest_change(*rest)) for n, *rest in events
    ]


def test_handles_empty_inputs_and_rejects_duplicate_column_names(spark, either_plan):
    events_df = spark.range(3).toDF("at")
    changes_df = spark.range(3).toDF("since")
    assert (
        collect_sorted(
            as_of_join(events_df, changes_df.limit(0), "at", "since"), "since"
        )
        == [(None,)] * 3
    )
    assert as_of_join(events_df.limit(0), changes_df, "at", "since").isEmpty()
    with pytest.raises(ValueError, match="both have"):
        as_of_join(events_df, events_df, "at", "at")


def test_distributes_skewed_timestamp_across_partitions(spark, many_partitions):
    events_df = spark.range(40_000).withColumn("at", lit(1000))
    joined_df = as_of_join(events_df, spark.range(2000).toDF("since"), "at", "since")
    joined_pdf = joined_df.select(
        "id", "since", spark_partition_id().alias("task")
    ).toPandas()
    assert len(joined_pdf) == 40_000 and set(joined_pdf["since"]) == {1000}
    assert joined_pdf["task"].value_counts().max() < 40_000 / 3


def test_prediction_lineage_with_few_runs_avoids_shuffle(spark, tiny_dir):
    plan = get_final_plan(prediction_lineage(spark, tiny_dir))
    assert "Exchange hashpartitioning" not in plan and "NestedLoop" not in plan
