"""The tables that the jobs maintain, all under one root directory."""

from collections.abc import Collection
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillwatch.schemas import (
    BOOLEAN,
    DATE,
    INT,
    LONG,
    PREDICTIONS,
    RETRAINING_SCHEDULE,
    STRING,
    TRANSACTION_LOG,
    TRANSACTIONS,
    DRIFT_RESULTS,
    build_schema,
)
from tillwatch.session import scratch_folder
from tillwatch.sources import files
from tillwatch.sources.inputs import read_input
from tillwatch.sources.models import ModelRegistry
from tillwatch.sources.snapshots import SnapshotStore
from tillwatch.sources.table import Table

# Inputs that a warehouse can be seeded with.
INHERITABLE = ("all_transactions", "predictions", "training_runs", "model")

PARTITIONED_LOG = build_schema(TRANSACTION_LOG, simulation_day=INT)

# These extend the input schemas with lineage columns, which are null for inherited rows.
MASTER = build_schema(TRANSACTIONS, log_id=LONG, origin=STRING)
STORED_PREDICTIONS = build_schema(
    PREDICTIONS,
    log_id=LONG,
    ingest_date=DATE,
    model_version=INT,
    existing_id=LONG,
    inserted=BOOLEAN,
)
LABEL_CHANGES = build_schema(
    prediction_id=LONG,
    update_id=LONG,
    label=BOOLEAN,
    prediction=BOOLEAN,
    previous_label=BOOLEAN,
    previous_update_id=LONG,
)


class Warehouse:
    """The persistent state of the fraud service.

    The warehouse is seeded with the inputs in ``data_dir`` that are listed in ``inherit``.
    ``data_dir`` is treated as read-only.

    Attributes:
        log: The source log, partitioned by day.
        snapshots: Parquet and CSV snapshots of each ingested date.
        transactions: The master table.
        predictions: Scores as originally written. Later reviews are stored in ``labels``.
        labels: A change log of prediction labels, so reviews never rewrite predictions.
        drift_history: One drift result per date.
        schedule: The retraining decisions of the streaming loop.
        models: Saved models and training runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        data_dir: str | None = None,
        inherit: Collection[str] = INHERITABLE,
    ) -> None:
        inherited = set(inherit) if data_dir else set()
        if unknown := inherited.difference(INHERITABLE):
            raise ValueError(f"cannot inherit {sorted(unknown)}")

        def read_base(name: str) -> DataFrame | None:
            return read_input(spark, data_dir, name) if name in inherited else None

        self.spark = spark
        self.root = root
        self.log = Table(spark, f"{root}/log", PARTITIONED_LOG, "simulation_day")
        self.snapshots = SnapshotStore(spark, f"{root}/snapshots")
        self.transactions = Table(
            spark,
            f"{root}/transactions",
            MASTER,
            "ingest_date",
            read_base("all_transactions"),
        )
        self.predictions = Table(
            spark,
            f"{root}/predictions",
            STORED_PREDICTIONS,
            "ingest_date",
            read_base("predictions"),
        )
        self.labels = Table(spark, f"{root}/labels", LABEL_CHANGES)
        self.drift_history = Table(spark, f"{root}/drift_history", DRIFT_RESULTS)
        self.schedule = Table(spark, f"{root}/schedule", RETRAINING_SCHEDULE)
        self.models = ModelRegistry(
            spark,
            root,
            read_base("training_runs"),
            data_dir if "model" in inherited else None,
        )

    @classmethod
    def scratch(
        cls, spark: SparkSession, data_dir: str | None = None, *inherit: str
    ) -> Self:
        """Create a warehouse in the cluster's shared scratch directory with only inherited data."""
        return cls(spark, scratch_folder(spark), data_dir, inherit)

    def create_tables(self) -> None:
        """Create the transaction, prediction and training run tables if they do not exist."""
        for table in (self.transactions, self.predictions, self.models.runs):
            table.create()

    def reset(self) -> None:
        """Truncate the master, prediction and label tables, keeping models and training runs."""
        for table in (self.labels, self.predictions, self.transactions):
            table.replace(table.read().limit(0))

    def compact(self) -> None:
        """Compact the tables that streams append to, each into a single load of large files."""
        names = files.list_matching(self.spark, f"{self.root}/quarantine", "*")
        quarantine_tables = filter(Table.is_written, map(self.quarantine, names))
        for table in (
            self.labels,
            self.predictions,
            self.transactions,
            *quarantine_tables,
        ):
            table.replace(table.read())

    def report(self, name: str) -> Table:
        """Return the named report table, for users or downstream systems."""
        return Table(self.spark, f"{self.root}/reports/{name}")

    def quarantine(self, name: str) -> Table:
        """Return the named quarantine table, which holds rejected rows for later repair."""
        return Table(self.spark, f"{self.root}/quarantine/{name}")
