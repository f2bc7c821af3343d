"""Streaming queries that process scoring requests and analyst label updates."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.plans.requests import answer_requests
from tillwatch.plans.reviews import apply_label_updates, label_metrics
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.runner import start_stream


def start_answering(
    warehouse: Warehouse, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Process each scoring request once, even if it arrives late or is redelivered."""
    return start_stream(
        warehouse, "requests", requests, partial(answer_requests, warehouse), every
    )


def start_labeling(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge label updates into predictions and publish quality metrics after each micro-batch."""

    def merge_label_updates(batch_df: DataFrame) -> None:
        apply_label_updates(warehouse, batch_df)
        label_metrics(warehouse)

    return start_stream(warehouse, "labels", updates, merge_label_updates, every)
