"""Tests that each day closes exactly once and no rows are lost across stream restarts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import day, make_df, make_log_row, collect_sorted, stopped_at
from tillwatch.schemas import TRANSACTION_LOG
from tillwatch.sources.inputs import stream_files
from tillwatch.streaming import closing
from tillwatch.streaming.replay import with_delivery_number

COUNT_COLUMNS = closing.DAY_COUNTS.names


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes (log_id, step, isfraud) rows to one file and drains the stream."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_process(*rows, **options):
        if rows:
            log_rows = [
                make_log_row(log_id, step=step, isfraud=is_fraud)
                for log_id, step, is_fraud in rows
            ]
            arrow_table = pa.Table.from_pylist(
                log_rows, to_arrow_schema(TRANSACTION_LOG)
            )
            pq.write_table(arrow_table, input_dir / f"{rows[0][0]}.parquet")
        stream_df = stream_files(spark, str(input_dir), TRANSACTION_LOG)
        closing.start_closing(warehouse, stream_df, **options).awaitTermination()

    return write_and_process


def test_day_closes_at_watermark_and_is_evicted_from_state(warehouse, deliver):
    def get_closed_day_counts():
        return collect_sorted(
            closing.closed_days(warehouse).read().where("record_count > 0"),
            *COUNT_COLUMNS,
        )

    deliver((1, 1, 0), (2, 24, 2), (3, 30, None), (4, None, 1))
    deliver((5, 2, 1))
    assert get_closed_day_counts() == []
    assert collect_sorted(closing.read_open_day_counts(warehouse)) == [
        (day(0), 3, 2),
        (day(1), 1, 0),
    ]
    deliver((6, 31, 0))
    deliver((7, 24, 1), (8, 25, 1), (9, -100, 0), (10, -(2**31), 0))
    assert get_closed_day_counts() == [(day(0), 3, 2)]
    assert collect_sorted(closing.read_open_day_counts(warehouse)) == [(day(1), 3, 1)]
    assert collect_sorted(closing.late_rows(warehouse).read(), "log_id") == [
        (7,),
        (9,),
        (10,),
    ]
    assert collect_sorted(
        closing.summarize_daily_counts(warehouse).where("year(ingest_date) > 0")
    ) == [
        (day(-5), True, 0, 0, 1, 0, 1, 0),
        (day(0), True, 3, 2, 1, 1, 4, 3),
        (day(1), False, 3, 1, 0, 0, 3, 1),
    ]


def test_restart_does_not_reopen_days_or_lose_rows(warehouse, deliver):
    deliver((1, 1, 1), (2, 31, 0), (3, 32, 0))
    with stopped_at("late_rows", after_write=True):
        deliver((4, 2, 1), (5, 200, 0))
    # Row 6 is pending at restart, so it is processed in the micro-batch that closes its day.
    with stopped_at("closed_days", after_write=True):
        deliver((6, 33, 1), (7, 3, 0))
    assert (
        closing.summarize_daily_counts(warehouse).where("total_rows = 3").count() == 2
    )
    deliver((8, 100, 1))
    assert collect_sorted(closing.summarize_daily_counts(warehouse)) == [
        (day(0), True, 1, 1, 2, 1, 3, 2),
        (day(1), True, 3, 1, 0, 0, 3, 1),
        (day(4), True, 0, 0, 1, 1, 1, 1),
        (day(8), False, 1, 0, 0, 0, 1, 0),
    ]
    closed_dates = collect_sorted(closing.closed_days(warehouse).read(), "ingest_date")
    assert len(set(closed_dates)) == len(closed_dates)


def test_future_dated_rows_do_not_close_days_and_are_stored_once(warehouse, deliver):
    far_future_step = 24 * 365 * 100
    with stopped_at("early_rows", after_write=True):
        deliver((1, 1, 0), (2, far_future_step, 1), (3, 2**31 - 1, 0), lead_hours=24)
    deliver((4, 2, 1), (5, 31, 0), (6, far_future_step, 0), lead_hours=24)
    deliver((7, 3, 0), (8, 32, 1), lead_hours=24)
    assert collect_sorted(closing.early_rows(warehouse).read(), "log_id") == [
        (2,),
        (3,),
        (6,),
    ]
    assert collect_sorted(closing.summarize_daily_counts(warehouse)) == [
        (day(0), True, 2, 1, 1, 0, 3, 1),
        (day(1), False, 2, 1, 0, 0, 2, 1),
    ]


def test_delivery_number_increments_when_max_date_advances(spark):
    steps = [30, 2, None, 48, 100, 60, 97, 0, 121]
    log_df = make_df(
        spark,
        TRANSACTION_LOG,
        [make_log_row(3 * n, step=s) for n, s in enumerate(steps)],
    )
    delivery_numbers = [
        number
        for _, number in collect_sorted(
            with_delivery_number(log_df), "log_id", "delivery"
        )
    ]
    assert delivery_numbers == [1, 1, 1, 2, 2, 2, 2, 3]


def test_replay_resumes_after_failure(spark, warehouse):
    # Step 27 is not late because it arrives in the same batch as step 50, which closes its day.
    steps = [1, 26, 2, 50, 3, 60, 27, 80, 28]
    log_df = make_df(
        spark,
        TRANSACTION_LOG,
        [make_log_row(n, step=step) for n, step in enumerate(steps)],
    )
    with stopped_at("closed_days"):
        closing.close_replayed_days(warehouse, log_df, delay_hours=1)
    for _ in range(2):
        closing.close_replayed_days(warehouse, log_df, delay_hours=1)
    assert collect_sorted(closing.late_rows(warehouse).read(), "step") == [(3,), (28,)]
    counts = collect_sorted(
        closing.summarize_daily_counts(warehouse),
        "ingest_date",
        "record_count",
        "total_rows",
    )
    assert counts == [(day(0), 2, 3), (day(1), 2, 3), (day(2), 2, 2), (day(3), 1, 1)]
