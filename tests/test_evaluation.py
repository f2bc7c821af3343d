"""Tests for ROC metrics and model promotion against independently computed results."""

import math
from datetime import UTC, datetime

import numpy as np
import pytest

from tests.support import assert_same_rows, make_df, collect_sorted, run_sql
from tillwatch.bounded import create_local_df
from tillwatch.operators import evaluation, promotion
from tillwatch.queries import evaluation as queries
from tillwatch.queries import evaluation_sql
from tillwatch.schemas import (
    BOOLEAN,
    DOUBLE,
    TRAINING_RUNS,
    VALIDATION_SCORES,
    build_schema,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

SCORE_SCHEMA = build_schema(label=BOOLEAN, score=DOUBLE)


def test_roc_curve_matches_sql_across_partitions(spark, sample_dir):
    curve = queries.roc_curve(spark, sample_dir).toArrow()
    assert_same_rows(curve, run_sql(sample_dir, evaluation_sql.ROC_CURVE))


def test_approx_auc_bounds_contain_exact_true_class_auc(spark, rough_dir):
    (exact,) = run_sql(rough_dir, evaluation_sql.TRUE_CLASS_AUC).to_pylist()
    estimate = queries.roc_auc_approx(spark, rough_dir).first()
    assert estimate[:2] == (exact["fraud_rows"], exact["legitimate_rows"])
    assert (
        estimate.auc_low
        <= exact["auc"]
        <= estimate.auc_high
        <= estimate.auc_low + 0.002
    )


@pytest.mark.parametrize(
    ("label", "figures"), [(False, (1.0, 0.0, 0.0)), (None, (None,) * 3)]
)
def test_fraud_metrics_are_zero_without_fraud_and_null_without_labels(
    spark, label, figures
):
    schema = build_schema(prediction=BOOLEAN, actual_label=BOOLEAN)
    metrics_df = evaluation.compute_quality_metrics(
        create_local_df(spark, [(False, label)], schema)
    )
    assert collect_sorted(
        metrics_df, "accuracy", "fraud_precision", "fraud_recall"
    ) == [figures]


@pytest.mark.parametrize(
    ("min_gain", "promoted"), [(0.0, {"first", "better"}), (0.5, {"first"})]
)
def test_promotion_requires_improvement_above_min_gain(spark, min_gain, promoted):
    fraud_scores = {"first": (0.1, None), "better": (0.9, 0.5), "equal": (0.9, 0.9)}
    runs = [
        {"run_id": run_id, "finished_at": datetime(2025, 11, day_of_month, tzinfo=UTC)}
        for day_of_month, run_id in enumerate([*fraud_scores, "without_rows"], 1)
    ]
    validation_rows = [
        (run_id, 1, True, *scores) for run_id, scores in fraud_scores.items()
    ]
    validation_rows += [(run_id, 2, False, 0.5, 0.5) for run_id in fraud_scores]
    promotion_log_df = promotion.build_promotion_log(
        make_df(spark, TRAINING_RUNS, runs),
        create_local_df(spark, validation_rows, VALIDATION_SCORES),
        min_gain,
    )
    assert collect_sorted(
        promotion.with_serving_flag(promotion_log_df),
        "model_version",
        "promoted",
        "serving",
    ) == [
        (version, run_id in promoted, version == len(promoted))
        for version, run_id in enumerate(fraud_scores, 1)
    ]
