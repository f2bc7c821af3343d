"""Tests that streams match batch results despite out-of-order files and a replayed micro-batch."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, collect_sorted, run_sql, stopped_at
from tillwatch.plans.requests import request_summaries, responses
from tillwatch.queries import ingestion_sql, models_sql, streams_sql
from tillwatch.schemas import INPUT_TABLES, NATURAL_KEY
from tillwatch.sources.inputs import stream_files
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming import drift, requests, transactions


@pytest.fixture
def run_stream(spark, tiny_dir, tmp_path):
    """Stream a table as two files, later rows first, with a restart in between.

    The stream is interrupted right after the first micro-batch writes to ``stop_after``, so Spark
    replays that batch. ``overlap`` is the number of rows that the second file redelivers.
    """

    def run(start_stream, table_name, stop_after, inherit=(), overlap=0):
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"), tiny_dir, inherit)
        table = pq.read_table(Path(tiny_dir, f"{table_name}.parquet"))
        jitter = np.random.default_rng(0).normal(0, len(table) / 8, len(table))
        table, midpoint = (
            table.take(np.argsort(np.arange(len(table)) + jitter)),
            len(table) // 2,
        )
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()

        def process_available_files():
            df = stream_files(
                spark, str(input_dir), INPUT_TABLES[table_name], files_per_batch=1
            )
            start_stream(warehouse, df).awaitTermination()

        pq.write_table(table[midpoint:], input_dir / "first.parquet")
        with stopped_at(stop_after, after_write=True):
            process_available_files()
        pq.write_table(table[: midpoint + overlap], input_dir / "second.parquet")
        process_available_files()
        return warehouse

    return run


@pytest.fixture
def assert_holds(tiny_dir):
    def assert_matches_sql(df, sql):
        expected = run_sql(tiny_dir, sql)
        assert_same_rows(df.select(expected.column_names).toArrow(), expected)

    return assert_matches_sql


def test_rows_are_ingested_exactly_once(run_stream, assert_holds):
    warehouse = run_stream(transactions.start_ingest, "transaction_log", "transactions")
    master_df = warehouse.transactions.read()
    assert_holds(master_df, ingestion_sql.INGESTED_ROWS)
    assert master_df.select("id").distinct().count() == master_df.count()
    source_files = {
        Path(path).name for (path,) in collect_sorted(master_df, "source_file")
    }
    assert source_files == {"first.parquet", "second.parquet"}


def test_late_rows_are_counted_by_event_date(run_stream, assert_holds):
    warehouse = run_stream(
        transactions.start_daily_counts, "transaction_log", "daily_counts"
    )
    assert_holds(
        transactions.daily_counts(warehouse).read(), streams_sql.STREAM_DAILY_COUNTS
    )


def test_scoring_deduplicates_transactions_across_batches(run_stream, assert_holds):
    inherit = ("all_transactions", "model")
    warehouse = run_stream(
        transactions.start_scoring, "transaction_log", "predictions", inherit
    )
    predictions_df = warehouse.predictions.read()
    assert_holds(
        predictions_df, f"SELECT * EXCLUDE inserted FROM ({models_sql.LOG_PREDICTIONS})"
    )
    inserted_df = warehouse.transactions.read().filter("origin = 'added'")
    assert inserted_df.select(*NATURAL_KEY).distinct().count() == inserted_df.count()
    new_ids_df = (
        predictions_df.filter("existing_id IS NULL").select("transaction_id").distinct()
    )
    assert collect_sorted(new_ids_df) == collect_sorted(inserted_df, "id")


def test_late_rows_update_drift_history_and_resolve_alerts(run_stream, assert_holds):
    inherit = ("training_runs",)
    warehouse = run_stream(
        drift.start_monitoring, "transaction_log", "drift_history", inherit
    )
    history_df = warehouse.drift_history.read()
    assert_holds(history_df, streams_sql.STREAM_DRIFT)
    alerts_df = warehouse.report("drift_alerts").read()
    open_alerts = collect_sorted(alerts_df.filter("resolved_at IS NULL"), "ingest_date")
    assert open_alerts == collect_sorted(history_df.filter("critical"), "ingest_date")
    assert len(open_alerts) < alerts_df.count()


def test_latest_label_is_used_regardless_of_arrival_order(run_stream, assert_holds):
    warehouse = run_stream(
        requests.start_labeling, "label_updates", "labels", ["predictions"], 20
    )
    assert_holds(
        warehouse.report("label_metrics").read(), streams_sql.STREAM_LABEL_METRICS
    )


def test_redelivered_requests_are_deduplicated(run_stream, assert_holds):
    warehouse = run_stream(
        requests.start_answering, "score_requests", "responses", ["model"], 5
    )
    assert_holds(request_summaries(warehouse).read(), streams_sql.STREAM_SCORE_REQUESTS)
    scored = f"FROM ({models_sql.SCORE_REQUEST_BATCHES}) WHERE status = 'scored'"
    assert_holds(
        responses(warehouse).read(),
        f"SELECT request_id, record_no, prediction {scored}",
    )
