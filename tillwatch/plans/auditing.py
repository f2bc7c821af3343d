"""Build audit lists, lookups, the dashboard and exports from the current warehouse state."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillwatch.bounded import create_local_df
from tillwatch.functions.dates import day_of_step, is_in_day_range
from tillwatch.functions.numbers import finite_or_null
from tillwatch.operators import audit
from tillwatch.operators.evaluation import compute_quality_metrics
from tillwatch.plans.reviews import apply_label_updates, labeled_predictions
from tillwatch.plans.scoring import score_log
from tillwatch.schemas import AUDIT_ROWS, DOUBLE, LONG, build_schema
from tillwatch.session import materialize, run_concurrently
from tillwatch.sources.table import Table
from tillwatch.sources.warehouse import Warehouse


def get_current_audit_view(warehouse: Warehouse, *extra_cols: str) -> DataFrame:
    """Return predictions with their current labels, joined to their transactions."""
    return audit.audit_view(
        labeled_predictions(warehouse), warehouse.transactions.read(), *extra_cols
    )


def refresh(warehouse: Warehouse, updates: DataFrame, log: DataFrame) -> None:
    """Merge pending label updates, then score the latest date in the log.

    This is idempotent. In particular, a quarantined request stays quarantined, even if the
    unknown id it references has since been assigned to a new prediction.
    """
    quarantine = warehouse.quarantine("label_requests")
    if quarantine.is_written():
        updates = updates.join(
            quarantine.read().select("update_id"), "update_id", "left_anti"
        )
    apply_label_updates(warehouse, updates)
    step = col("step")
    latest_day = log.agg(day_of_step(F.max(step))).first()[0] or 0
    score_log(
        warehouse,
        log.filter(step.isNull() | is_in_day_range(step, latest_day, latest_day)),
    )


def get_current_audit_lists(warehouse: Warehouse, queue_size: int = 50) -> DataFrame:
    """Return the audit view with each row's rank in its list and in the review queue.

    Predictions scored from the log (``is_new``) rank ahead of all pre-existing ones.
    """
    audit_df = get_current_audit_view(warehouse, "log_id").withColumn(
        "is_new", col("log_id").isNotNull()
    )
    return audit.with_list_ranks(
        materialize(audit_df), ("is_new", *audit.RECENCY_COLUMNS), queue_size
    )


def look_up(warehouse: Warehouse, ids: Iterable[int]) -> DataFrame:
    """Return the current audit row for each given prediction or transaction id."""
    lookup_ids = create_local_df(
        warehouse.spark, zip(ids), build_schema(lookup_id=LONG)
    )
    predictions = labeled_predictions(warehouse)
    transactions = warehouse.transactions.read()
    return audit.lookup_by_either_id(predictions, transactions, lookup_ids)


def publish_dashboard(warehouse: Warehouse, max_errors: int = 10) -> DataFrame:
    """Write dashboard metrics and the most confident errors of each type; return the metrics."""
    audit_df = get_current_audit_view(warehouse)
    metrics = audit.with_transaction_total(
        compute_quality_metrics(audit_df), warehouse.transactions.read()
    )
    top_errors = audit.get_most_confident_errors(audit_df, max_errors)
    published_metrics, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.report("dashboard").replace(metrics),
        lambda: warehouse.report("dashboard_mistakes").replace(top_errors),
    )
    return published_metrics


def get_export_table(warehouse: Warehouse, name: str) -> Table:
    """Return a JSON export table: ``predictions``, ``frauds`` or ``non_frauds``.

    Only ``predictions`` includes ``created_at``.
    """
    fields = [f for f in AUDIT_ROWS if name == "predictions" or f.name != "created_at"]
    path = f"{warehouse.root}/exports/{name}"
    return Table(warehouse.spark, path, StructType(fields), file_format="json")


def export_json(warehouse: Warehouse) -> DataFrame:
    """Write the three JSON exports, sorted newest first across files, and return ``predictions``.

    JSON has no NaN or infinity, so these become null. The rows are joined and sorted only once.
    """
    finite_cols = {
        f.name: finite_or_null(col(f.name)) for f in AUDIT_ROWS if f.dataType == DOUBLE
    }
    audit_df = (
        get_current_audit_view(warehouse)
        .select(AUDIT_ROWS.names)
        .withColumns(finite_cols)
    )
    sorted_df = materialize(audit_df.orderBy(*audit.newest_first()))
    exports = {
        "predictions": sorted_df,
        "frauds": sorted_df.filter("prediction"),
        "non_frauds": sorted_df.filter("NOT prediction"),
    }
    write_tasks = (
        partial(get_export_table(warehouse, name).replace, df)
        for name, df in exports.items()
    )
    return run_concurrently(warehouse.spark, *write_tasks)[0]
