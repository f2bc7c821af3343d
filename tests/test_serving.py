"""Tests for pipeline fitting, persistence, comparison and serving across all model types."""

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, lit

from tests.support import (
    make_amount_model,
    make_df,
    make_log_row,
    collect_sorted,
    write_tables,
)
from tillwatch.learning.features import Feature, build_feature_matrix
from tillwatch.learning.logistic import fit_logistic
from tillwatch.learning.scorers import PythonModel, score
from tillwatch.learning.stages import FeatureEncoder
from tillwatch.operators.training_sets import filter_usable_examples
from tillwatch.plans import serving
from tillwatch.schemas import BOOLEAN, TRANSACTION_LOG, build_schema
from tillwatch.sources.models import load_model
from tillwatch.sources.warehouse import Warehouse


def build_design_matrix(df, features, *passthrough):
    """Sort by the ``passthrough`` columns; return them and a design matrix with a leading intercept."""
    pdf = (
        build_feature_matrix(df, features, *passthrough, fill_missing=True)
        .orderBy(*passthrough)
        .toPandas()
    )
    return (
        pdf[list(passthrough)],
        np.c_[np.ones(len(pdf)), pdf.drop(columns=list(passthrough))],
    )


def predict_probabilities(matrix, weights):
    return 0.5 + 0.5 * np.tanh(matrix @ weights / 2)


def fit_reference_weights(matrix, labels):
    """Return the weights that minimize L2-regularized log loss, using damped Newton steps."""
    weights = np.zeros(matrix.shape[1])
    penalty = np.diag([0.0] + [1.0] * (matrix.shape[1] - 1))
    for _ in range(200):
        probs = predict_probabilities(matrix, weights)
        gradient = matrix.T @ (probs - labels) + penalty @ weights
        weights -= (
            np.linalg.solve(matrix.T * (probs - probs**2) @ matrix + penalty, gradient)
            / 4
        )
    assert np.abs(gradient).max() < 1e-8
    return weights


@pytest.mark.parametrize(
    ("labels", "chance"), [([], 0), ([False, None], 0), ([True, None], 1)]
)
def test_single_class_model_predicts_zero_or_one(spark, warehouse, labels, chance):
    schema = build_schema(TRANSACTION_LOG, label=BOOLEAN)
    train_df = make_df(spark, schema, [{"label": label} for label in labels])
    model = load_model(spark, warehouse.models.save(fit_logistic(train_df), {}))
    scored_df = score(make_df(spark, TRANSACTION_LOG, [make_log_row(1)]), model)
    assert collect_sorted(scored_df, "predict_proba", "prediction") == [
        (chance, bool(chance))
    ]


def test_all_model_types_score_consistently_and_preserve_input_columns(spark):
    class StubClassifier:
        def predict_proba(self, pdf):
            return np.c_[1 - pdf["amount"], pdf["amount"]]

    class StubRegressor:
        def predict(self, pdf):
            return pdf["amount"]

    rows = [make_log_row(amount, amount=float(amount)) for amount in (0, 25, 75, 100)]
    df = make_df(spark, TRANSACTION_LOG, rows).withColumns(
        {name: lit("kept") for name in ("features", "probability", "whole_row")}
    )
    stages = [
        VectorAssembler(inputCols=["amount"], outputCol="features"),
        LinearRegression(),
    ]
    train_df = df.selectExpr("amount", "amount / 100 AS label")
    pipeline_model = Pipeline(stages=stages).fit(train_df)
    scaled_features = [Feature("amount", 0.0, 100.0)]
    for model in (
        "amount / 100",
        col("amount") / 100,
        pipeline_model,
        PythonModel(StubClassifier(), scaled_features),
        PythonModel(StubRegressor(), scaled_features),
    ):
        scored = collect_sorted(score(df, model))
        assert [row[:-2] for row in scored] == collect_sorted(df)
        assert [row[-2] for row in scored] == pytest.approx(
            [0, 0.25, 0.75, 1], abs=1e-9
        )
        assert [row[-1] for row in scored] == [False, False, True, True]
    with pytest.raises(TypeError):
        score(df, StubRegressor())


def test_formula_model_is_promoted_only_if_auc_improves(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", **make_amount_model(15.0))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), input_dir)
    rows = [make_log_row(n, amount=10.0 * n, isfraud=int(n == 3)) for n in (1, 2, 3)]
    log_df = make_df(spark, TRANSACTION_LOG, [*rows, make_log_row(4, amount=math.nan)])
    for formula, expected_version in (
        ("1 / amount", 0),
        ("amount / 40", 1),
        ("amount / 50", 1),
    ):
        serving.evaluate_candidate_model(
            warehouse, warehouse.models.save(formula, {}), log_df
        )
        assert warehouse.models.serving().version == expected_version
    assert warehouse.models.load(warehouse.models.serving()) == "amount / 40"
    with pytest.raises(TypeError):
        warehouse.models.save(PythonModel(object(), []), {})


def test_pipeline_round_trips_before_and_after_fit_and_rejects_incomplete_save(
    spark, tmp_path
):
    Pipeline(stages=[FeatureEncoder(["DEBIT", "TRANSFER"], "inputs")]).save(
        str(tmp_path / "plan")
    )
    df = make_df(
        spark,
        TRANSACTION_LOG,
        [make_log_row(1, amount=1.0), make_log_row(2, amount=3.0)],
    )
    Pipeline.load(str(tmp_path / "plan")).fit(df).save(str(tmp_path / "pipeline"))
    encoded_df = (
        PipelineModel.load(str(tmp_path / "pipeline")).transform(df).orderBy("log_id")
    )
    assert encoded_df.first().inputs.tolist() == [-1, 0, 0, 0, 0, 1]

    (stage_dir,) = Path(tmp_path, "pipeline", "stages").iterdir()
    (stage_dir / "metadata").rename(stage_dir / "misplaced")
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
