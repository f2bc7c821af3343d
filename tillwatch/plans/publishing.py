"""Publish transactions and predictions as two catalog tables that can be queried with plain SQL.

Both are bucketed by transaction id, and predictions are partitioned by their transaction's date, so
a date can be replaced or dropped in both without affecting other dates. Each change writes its data
files, appends one row to the ``changes`` log, and only then updates the catalog. The log row is the
commit point: uncommitted changes are ignored, and opening the tables completes committed ones.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import ArrayType, StructType

from tillwatch.bounded import collect_bounded, create_local_df, prepare_lookup
from tillwatch.operators import audit
from tillwatch.operators.ledger import drop_orphan_predictions, deduplicate_transactions
from tillwatch.schemas import (
    DATE,
    INT,
    LONG,
    PREDICTIONS,
    STRING,
    TIMESTAMP,
    TRANSACTIONS,
    build_schema,
)
from tillwatch.session import materialize, run_concurrently
from tillwatch.sources import files
from tillwatch.sources.named_table import NamedTable, Partition, to_sql_literal
from tillwatch.sources.table import Table
from tillwatch.sources.warehouse import Warehouse

CHANGE_LOG_SCHEMA = build_schema(
    load_no=LONG,
    action=STRING,
    ingest_date=DATE,
    written_transactions=LONG,
    written_predictions=LONG,
    quarantined_predictions=LONG,
    hot_transactions=ArrayType(LONG),
    buckets=INT,
    made_at=TIMESTAMP,
)

_MAX_CHANGES = 1_000_000
_BYTES_PER_BUCKET = 2**32

# A transaction is a hot key if its predictions in a load exceed both this and the mean bucket size.
MIN_HOT_PREDICTIONS = 1_000_000
_SAMPLES_PER_HOT_KEY = 100


def choose_bucket_count(expected_bytes: int, cores: int) -> int:
    """Return enough buckets to use all cores and keep join tasks (one per bucket) small."""
    return max(-(-expected_bytes // _BYTES_PER_BUCKET), cores)


class AuditTables:
    """Manage a warehouse's ``<database>.transactions`` and ``<database>.predictions`` tables.

    Initialization creates missing catalog entries and syncs their partitions, so a session-scoped
    catalog is sufficient. ``buckets`` is ignored once a change has been committed. Concurrent
    writers are not supported.

    Attributes:
        changes: The change log, with written and quarantined row counts for each change.
        orphans: Quarantined predictions with no matching transaction. They can be appended again.
    """

    def __init__(
        self, warehouse: Warehouse, database: str = "audit", buckets: int | None = None
    ) -> None:
        spark = warehouse.spark
        root = files.qualify_path(spark, f"{warehouse.root}/published")
        self.changes = Table(spark, f"{root}/changes", CHANGE_LOG_SCHEMA)
        self.orphans = warehouse.quarantine("orphan_predictions")
        self._history = collect_bounded(self.changes.read(), _MAX_CHANGES, "changes")
        if self._history:
            buckets = self._history[0].buckets
        self._buckets = buckets or spark.sparkContext.defaultParallelism

        def build_table(name: str, schema: StructType, bucket_key: str) -> NamedTable:
            name_and_path = (f"{database}.{name}", f"{root}/{name}")
            return NamedTable(
                spark,
                *name_and_path,
                schema,
                bucket_key,
                self._buckets,
                sorted({"id", bucket_key}),
            )

        self.transactions = build_table("transactions", TRANSACTIONS, "id")
        prediction_schema = build_schema(PREDICTIONS, ingest_date=DATE)
        self.predictions = build_table(
            "predictions", prediction_schema, "transaction_id"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {to_sql_literal(root)}"
        )
        self.transactions.create()
        self.predictions.create()
        self._update_catalog()

    def audit_view(self) -> DataFrame:
        """Join predictions to their transactions without a shuffle.

        Each bucket is joined by a single task. To avoid skew, the few hot transactions are joined
        separately by broadcast, so any number of tasks can read their predictions.
        """
        predictions = self.predictions.read()
        transactions = self.transactions.read()
        hot_keys = sorted(
            {key for change in self._live_changes() for key in change.hot_transactions}
        )
        if not hot_keys:
            return audit.audit_view(predictions, transactions)
        is_hot_prediction = col("transaction_id").isin(hot_keys)
        is_hot_transaction = col("id").isin(hot_keys)
        hot_lookup = prepare_lookup(transactions.filter(is_hot_transaction))
        bucket_joined = audit.audit_view(
            predictions.filter(~is_hot_prediction), transactions
        )
        return bucket_joined.union(
            audit.audit_view(predictions.filter(is_hot_prediction), hot_lookup)
        )

    def look_up(self, ids: DataFrame) -> DataFrame:
        """Return the latest audit row for each ``lookup_id`` (a prediction or transaction id)."""
        return audit.lookup_by_either_id(
            self.predictions.read(), self.transactions.read(), ids
        )

    def append(self, transactions: DataFrame, predictions: DataFrame) -> Row:
        """Append rows with new ids and quarantine predictions that have no matching transaction.

        A prediction may reference a transaction from any earlier load. Returns the change log row.
        """
        load_no = self._next_load_no()
        new_transactions = _filter_new_rows(self.transactions, transactions)
        transaction_count, _ = self.transactions.write_load(
            load_no, new_transactions, lit(True)
        )

        new_predictions = _filter_new_rows(
            self.predictions, predictions.select(PREDICTIONS.names)
        )
        existing = _filter_to_id_range(
            self.transactions.read(), new_predictions, "transaction_id"
        )
        transaction_dates = existing.unionByName(
            self.transactions.read_load(load_no)
        ).selectExpr("id AS transaction_id", "ingest_date", "true AS is_owned")
        joined = materialize(
            new_predictions.join(transaction_dates, "transaction_id", "left")
        )
        has_transaction = col("is_owned").isNotNull()
        prediction_count, orphan_count = self.predictions.write_load(
            load_no, joined, has_transaction
        )
        if orphan_count:
            self.orphans.append_new(
                joined.filter(~has_transaction).select(PREDICTIONS.names), ["id"]
            )
        return self._commit(
            load_no, "append", None, transaction_count, prediction_count, orphan_count
        )

    def replace_date(
        self,
        ingest_date: date,
        transactions: DataFrame,
        predictions: DataFrame | None = None,
    ) -> Row:
        """Overwrite a date partition with ``transactions``, which may be derived from the table.

        Their predictions come from ``predictions`` if given, otherwise from the existing partition.
        All other predictions for the date are dropped. Raises ``ValueError`` without committing if
        any transaction has a different date.
        """
        load_no = self._next_load_no()
        matches_date = col("ingest_date").eqNullSafe(ingest_date)
        transaction_count, mismatch_count = self.transactions.write_load(
            load_no, transactions, matches_date
        )
        if mismatch_count:
            raise ValueError(
                f"{mismatch_count:,} transactions are not of {ingest_date}"
            )
        if predictions is None:
            predictions = self.predictions.read().filter(matches_date)
        matched = drop_orphan_predictions(
            predictions, self.transactions.read_load(load_no)
        )
        dated_predictions = matched.withColumn("ingest_date", lit(ingest_date))
        prediction_count, _ = self.predictions.write_load(
            load_no, dated_predictions, lit(True)
        )
        return self._commit(
            load_no, "replace", ingest_date, transaction_count, prediction_count
        )

    def drop_date(self, ingest_date: date) -> Row:
        """Drop a date's partitions from both tables without scanning any data."""
        return self._commit(self._next_load_no(), "drop", ingest_date)

    def compact(self) -> Row:
        """Rewrite both tables as a single load, which leaves about one file per date and bucket."""
        load_no = self._next_load_no()
        keep_all = lit(True)
        (transaction_count, _), (prediction_count, _) = run_concurrently(
            self.changes.spark,
            lambda: self.transactions.write_load(
                load_no, self.transactions.read(), keep_all
            ),
            lambda: self.predictions.write_load(
                load_no, self.predictions.read(), keep_all
            ),
        )
        return self._commit(
            load_no, "compact", None, transaction_count, prediction_count
        )

    def _next_load_no(self) -> int:
        last_load_nos = [
            table.last_load_no() for table in (self.transactions, self.predictions)
        ]
        return max(last_load_nos + [change.load_no for change in self._history]) + 1

    def _commit(
        self,
        load_no: int,
        action: str,
        ingest_date: date | None = None,
        transaction_count: int = 0,
        prediction_count: int = 0,
        orphan_count: int = 0,
    ) -> Row:
        values = (
            load_no,
            action,
            ingest_date,
            transaction_count,
            prediction_count,
            orphan_count,
        )
        hot_keys = self._hot_transactions(load_no, prediction_count)
        change = Row(*CHANGE_LOG_SCHEMA.names)(
            *values, hot_keys, self._buckets, datetime.now(UTC)
        )
        self.changes.append(
            create_local_df(self.changes.spark, [change], CHANGE_LOG_SCHEMA)
        )
        self._history.append(change)
        self._update_catalog()
        return change

    def _hot_transactions(self, load_no: int, prediction_count: int) -> list[int]:
        """Find hot keys (at most about one per bucket) by sampling; they only affect speed."""
        threshold = max(prediction_count // self._buckets, MIN_HOT_PREDICTIONS)
        if prediction_count <= threshold:
            return []
        sample = self.predictions.read_load(load_no).sample(
            _SAMPLES_PER_HOT_KEY / threshold, seed=0
        )
        hot_key_counts = (
            sample.groupBy("transaction_id")
            .count()
            .filter(col("count") > _SAMPLES_PER_HOT_KEY)
        )
        return [row.transaction_id for row in hot_key_counts.collect()]

    def _live_changes(self) -> list[Row]:
        """Return the changes from the last compaction onward, oldest first."""
        history = sorted(self._history, key=lambda change: change.load_no)
        last_compaction = max(
            (change.load_no for change in history if change.action == "compact"),
            default=0,
        )
        return [change for change in history if change.load_no >= last_compaction]

    def _update_catalog(self) -> None:
        """Register only live partitions, ordering updates to avoid orphans and duplicate ids."""
        changes = self._live_changes()
        committed_loads = {change.load_no for change in changes}
        min_load_by_date = {
            str(change.ingest_date): change.load_no
            for change in changes
            if change.ingest_date
        }

        def is_live(part: Partition) -> bool:
            return (
                part.load_no in committed_loads
                and part.load_no >= min_load_by_date.get(part.ingest_date, 0)
            )

        tables = [
            (table, table.shown()) for table in (self.predictions, self.transactions)
        ]
        for table, registered in tables:
            table.hide([part for part in registered if not is_live(part)])
        for table, registered in reversed(tables):
            table.show(list(filter(is_live, table.stored() - registered)))


def backfill(
    tables: AuditTables, transactions: DataFrame, predictions: DataFrame
) -> None:
    """Load historical data in two batches: older and undated rows, then the latest date."""
    is_latest = col("ingest_date") == transactions.agg(F.max("ingest_date")).first()[0]
    latest = transactions.filter(is_latest)
    latest_ids = prepare_lookup(latest.selectExpr("id AS transaction_id"))
    older = transactions.filter(~coalesce(is_latest, lit(False)))
    tables.append(older, predictions.join(latest_ids, "transaction_id", "left_anti"))
    tables.append(latest, predictions.join(latest_ids, "transaction_id", "left_semi"))


def remove_duplicates(tables: AuditTables, ingest_date: date) -> Row:
    """Deduplicate a date's transactions by natural key, keeping the most recently loaded row."""
    transactions = tables.transactions.read().filter(col("ingest_date") == ingest_date)
    return tables.replace_date(ingest_date, deduplicate_transactions(transactions))


def _filter_to_id_range(
    existing: DataFrame, incoming: DataFrame, id_column: str
) -> DataFrame:
    """Filter to ids >= the lowest incoming id. Ids increase over time, so scans skip old files."""
    return existing.filter(col("id") >= incoming.agg(F.min(id_column)).scalar())


def _filter_new_rows(table: NamedTable, df: DataFrame) -> DataFrame:
    if not table.shown():
        return df
    return df.join(
        _filter_to_id_range(table.read(), df, "id").select("id"), "id", "left_anti"
    )
