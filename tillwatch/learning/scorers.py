"""A common interface for scoring transactions, regardless of model type or training framework."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, pandas_udf, struct

from tillwatch.functions.labels import is_fraud_score
from tillwatch.learning.features import Feature, feature_values
from tillwatch.learning.trees import TreeModel
from tillwatch.schemas import DETAIL_COLUMNS, DOUBLE


class PythonModel(NamedTuple):
    """A fitted estimator with ``predict_proba`` or ``predict``, and its input features.

    The estimator receives pandas DataFrames with one column per feature and NaN for missing
    amounts. If it returns multiple columns, the second is used as the fraud probability.
    """

    estimator: object
    features: Sequence[Feature]

    @property
    def probability(self) -> Column:
        """The fraud probability of a row with ``type`` and the money columns."""
        predict = (
            getattr(self.estimator, "predict_proba", None) or self.estimator.predict
        )
        names = [feature.name for feature in self.features]

        def predict_batch(*columns: pd.Series) -> pd.Series:
            batch = pd.concat(columns, axis=1, keys=names)
            predictions = np.asarray(predict(batch), float).reshape(len(batch), -1)
            return pd.Series(
                predictions[:, min(predictions.shape[1] - 1, 1)], batch.index
            )

        predict_udf = pandas_udf(predict_batch, DOUBLE).asNondeterministic()
        return predict_udf(*feature_values(self.features))


# A string is interpreted as a Spark SQL scoring expression.
Scorer = TreeModel | Transformer | PythonModel | Column | str


def score(
    df: DataFrame,
    model: Scorer,
    score_col: str = "predict_proba",
    pred_col: str = "prediction",
) -> DataFrame:
    """Add the model's fraud probability and predicted label, leaving other columns unchanged."""
    scored_df = with_probability(df, model, score_col)
    return scored_df.withColumn(pred_col, is_fraud_score(col(score_col)))


def with_probability(df: DataFrame, model: Scorer, score_col: str) -> DataFrame:
    """Add the model's fraud probability, without a shuffle."""
    match model:
        case Transformer():
            return _score_with_transformer(df, model, score_col)
        case TreeModel() | PythonModel():
            return df.withColumn(score_col, model.probability)
        case str():
            return df.withColumn(score_col, expr(model).cast("double"))
        case Column():
            return df.withColumn(score_col, model.cast("double"))
    raise TypeError(f"cannot score with a {type(model).__name__}")


def _score_with_transformer(
    df: DataFrame, model: Transformer, score_col: str
) -> DataFrame:
    """Score with the last stage's probability, falling back to its prediction.

    The stages receive the transaction detail columns, never the flags. The original row is
    preserved in a struct column, so they can safely add or overwrite any other column.
    """
    detail_cols = (column for column in df.columns if column.lower() in DETAIL_COLUMNS)
    output_df = model.transform(df.select(struct("*").alias("whole_row"), *detail_cols))
    stage = model
    while isinstance(stage, PipelineModel):
        stage = stage.stages[-1]
    for default in ("probability", "prediction"):
        column = (
            stage.getOrDefault(f"{default}Col")
            if stage.hasParam(f"{default}Col")
            else default
        )
        if column in output_df.columns:
            is_vector = isinstance(output_df.schema[column].dataType, VectorUDT)
            probability = (
                vector_to_array(column)[1] if is_vector else col(column).cast("double")
            )
            scored_row = col("whole_row").withField(score_col, probability)
            return output_df.select(scored_row.alias("scored")).select("scored.*")
    raise ValueError(f"{stage} gives neither a probability nor a prediction")
