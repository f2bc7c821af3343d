"""Model persistence and the training run log that determines the serving model.

Each model is stored in a directory: a tree model as the ``model_features`` and ``model_nodes``
tables, an MLlib model as ``pipeline`` (including preprocessing), and a scoring formula as the
``model_formula`` table. A model is fully saved before its run is logged, and is served only after
a promoted run is logged. An interrupted job therefore leaves the previous model serving.
"""

import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, lit

from tillwatch.bounded import MAX_DATES, collect_bounded, create_local_df
from tillwatch.learning.features import Feature
from tillwatch.learning.scorers import Scorer
from tillwatch.learning.trees import Node, TreeModel
from tillwatch.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    MODEL_FEATURES,
    MODEL_NODES,
    STRING,
    TRAINING_RUNS,
    build_schema,
)
from tillwatch.session import run_concurrently
from tillwatch.sources import files
from tillwatch.sources.inputs import input_path, read_input
from tillwatch.sources.table import Table

MAX_MODEL_ROWS = 2_000_000

RUNS = build_schema(
    TRAINING_RUNS,
    effective_date=DATE,
    labeled_rows=LONG,
    fraud_rows=LONG,
    val_rows=LONG,
    val_auc=DOUBLE,
    val_accuracy=DOUBLE,
    incumbent_auc=DOUBLE,
    promoted=BOOLEAN,
    model_version=INT,
    model_path=STRING,
)


class ServingModel(NamedTuple):
    """Serving model metadata. The version starts at 0 and increments with each promotion."""

    version: int
    path: str
    auc: float | None


class ModelRegistry:
    """Registry of the models and training runs stored under a root directory.

    ``initial_model`` is the path of the model to serve until the first promotion.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_runs_df: DataFrame | None = None,
        initial_model: str | None = None,
    ) -> None:
        self.runs = Table(spark, f"{root}/training_runs", RUNS, base=base_runs_df)
        self._spark = spark
        self._root = root
        self._initial_model = initial_model
        self._loaded: dict[str, Scorer] = {}

    def serving(self) -> ServingModel | None:
        """Return the serving model's metadata, or None if no model is serving."""
        if self.runs.is_written():
            promoted_df = (
                self.runs.read().filter("promoted").orderBy(desc("model_version"))
            )
            if latest_run := promoted_df.select(
                "model_version", "model_path", "val_auc"
            ).first():
                return ServingModel(*latest_run)
        return (
            ServingModel(0, self._initial_model, None) if self._initial_model else None
        )

    def load(self, serving_model: ServingModel | None) -> Scorer:
        """Load and cache the model identified by :meth:`serving`."""
        if serving_model is None:
            raise FileNotFoundError(f"no model is in service in {self._root}")
        if serving_model.path not in self._loaded:
            self._loaded = {
                serving_model.path: load_model(self._spark, serving_model.path)
            }
        return self._loaded[serving_model.path]

    def save(self, model: Scorer, settings: Mapping[str, object]) -> str:
        """Save a model to a new directory without promoting it, and return the path."""
        model_dir = f"{self._root}/models/{uuid.uuid4().hex}"
        save_model(self._spark, model, model_dir, settings)
        return model_dir

    def dated_runs(self) -> dict[date, Row]:
        """Return drift-triggered training runs, keyed by effective date."""
        if not self.runs.is_written():
            return {}
        df = self.runs.read().filter(col("effective_date").isNotNull())
        return {
            run.effective_date: run
            for run in collect_bounded(df, MAX_DATES, "dated runs")
        }

    def log_run(self, fields: Mapping[str, object], *, promoted: bool) -> Row:
        """Log a run that just finished. If promoted, its model becomes the serving model."""
        run = {
            "run_id": uuid.uuid4().hex,
            "finished_at": datetime.now(UTC),
            "promoted": promoted,
        }
        if promoted:
            serving_model = self.serving()
            run["model_version"] = serving_model.version + 1 if serving_model else 0
        row = Row(**{**dict.fromkeys(RUNS.names), **run, **fields})
        self.runs.append(create_local_df(self._spark, [row], RUNS))
        return row


def load_features(spark: SparkSession, path: str) -> list[Feature]:
    """Load a saved model's features, ordered by ``feature_no``."""
    rows = sorted(
        _load_model_rows(spark, path, "model_features"), key=lambda row: row.feature_no
    )
    return [Feature(row.feature_name, row.center, row.spread) for row in rows]


def load_model(spark: SparkSession, path: str) -> Scorer:
    """Load a saved model. Raises ``FileNotFoundError`` if it or its preprocessing is missing."""
    if files.exists(spark, f"{path}/pipeline"):
        return _load_pipeline(spark, f"{path}/pipeline")
    if files.exists(spark, input_path(path, "model_formula")):
        return spark.read.parquet(input_path(path, "model_formula")).first().formula
    nodes = [Node(*row) for row in _load_model_rows(spark, path, "model_nodes")]
    return TreeModel(load_features(spark, path), nodes)


def save_features(spark: SparkSession, features: Sequence[Feature], path: str) -> None:
    """Save the features' scaling parameters, vocabulary and order."""
    rows = [(f.name, index, f.center, f.spread) for index, f in enumerate(features)]
    _save_model_table(
        create_local_df(spark, rows, MODEL_FEATURES), path, "model_features"
    )


def save_model(
    spark: SparkSession, model: Scorer, path: str, settings: Mapping[str, object]
) -> None:
    """Save a tree model, MLlib model or formula string along with its training settings.

    Other Python objects raise ``TypeError``, because unpickling can execute arbitrary code.
    """

    def save_row(table_name: str, values: Mapping[str, object]) -> None:
        columns = (lit(value).alias(column) for column, value in values.items())
        _save_model_table(spark.range(1).select(*columns), path, table_name)

    match model:
        case TreeModel():
            nodes_df = create_local_df(spark, model.nodes, MODEL_NODES)
            write_tasks = [
                lambda: save_features(spark, model.features, path),
                lambda: _save_model_table(nodes_df, path, "model_nodes"),
            ]
        case Transformer():
            pipeline = (
                model if isinstance(model, PipelineModel) else PipelineModel([model])
            )
            write_tasks = [lambda: pipeline.save(f"{path}/pipeline")]
        case str():
            write_tasks = [lambda: save_row("model_formula", {"formula": model})]
        case _:
            raise TypeError(f"cannot save a {type(model).__name__}")
    if settings:
        write_tasks.append(lambda: save_row("model_settings", settings))
    run_concurrently(spark, *write_tasks)


def _load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    if not files.list_matching(spark, path, "metadata/part-*"):
        raise FileNotFoundError(f"the pipeline in {path} has no list of its stages")
    (stage_uids,) = (
        spark.read.json(f"{path}/metadata").select("paramMap.stageUids").first()
    )
    if len(files.list_matching(spark, path, "stages/*/metadata")) < len(stage_uids):
        raise FileNotFoundError(f"the pipeline in {path} lacks one of {stage_uids}")
    return PipelineModel.load(path)


def _save_model_table(df: DataFrame, model_dir: str, name: str) -> None:
    df.coalesce(1).write.parquet(input_path(model_dir, name))


def _load_model_rows(spark: SparkSession, model_dir: str, name: str) -> list[Row]:
    if files.exists(spark, input_path(model_dir, name)):
        if rows := collect_bounded(
            read_input(spark, model_dir, name), MAX_MODEL_ROWS, name
        ):
            return rows
    raise FileNotFoundError(f"the model in {model_dir} has no {name}")
