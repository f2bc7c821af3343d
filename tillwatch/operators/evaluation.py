"""Confusion matrices and classification metrics for model predictions.

Inputs have boolean ``prediction`` and ``actual_label`` columns; a null label means not reviewed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillwatch.functions.numbers import ratio_or_zero

_REPORT_METRICS = ("class_precision", "class_recall", "class_f1")


def confusion_matrix_aggregates(weight: Column | None = None) -> list[Column]:
    """Build the aggregates ``labeled_count``, ``unlabeled_count``, ``tn``, ``fp``, ``fn``, ``tp``.

    Rows are weighted by ``weight`` if given; otherwise each row counts once.
    """
    predicted = col("prediction")
    label = col("actual_label")
    conditions = {
        "labeled_count": label.isNotNull(),
        "unlabeled_count": label.isNull(),
        "tn": ~predicted & ~label,
        "fp": predicted & ~label,
        "fn": ~predicted & label,
        "tp": predicted & label,
    }
    row_weight = lit(1) if weight is None else weight
    return [
        coalesce(F.sum(when(condition, row_weight)), lit(0)).alias(name)
        for name, condition in conditions.items()
    ]


def with_quality_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add accuracy and the fraud class's precision, recall and F1 to confusion matrix counts.

    A zero denominator yields 0, but all four metrics are null if there are no labeled rows.
    """
    tn, fp, fn, tp, labeled_count = map(col, ("tn", "fp", "fn", "tp", "labeled_count"))
    metrics = {
        "accuracy": ratio_or_zero(tp + tn, labeled_count),
        "fraud_precision": ratio_or_zero(tp, tp + fp),
        "fraud_recall": ratio_or_zero(tp, tp + fn),
        "fraud_f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
    return confusion_df.withColumns(
        {name: when(labeled_count > 0, value) for name, value in metrics.items()}
    )


def compute_quality_metrics(
    predictions_df: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, the confusion matrix and quality metrics for each group with predictions."""
    confusion_df = predictions_df.groupBy(*groups).agg(
        count("*").alias("total_predictions"),
        count_if("prediction").alias("predicted_frauds"),
        *confusion_matrix_aggregates(),
    )
    return with_quality_metrics(confusion_df.filter(col("total_predictions") > 0))


def classification_report(predictions_df: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, accuracy, and macro/weighted averages."""
    tn, fp, fn, tp, total = map(col, ("tn", "fp", "fn", "tp", "labeled_count"))

    def compute_class_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> list[Column]:
        return [
            ratio_or_zero(true_pos, true_pos + false_pos),
            ratio_or_zero(true_pos, true_pos + false_neg),
            ratio_or_zero(2 * true_pos, 2 * true_pos + false_pos + false_neg),
        ]

    def build_report_row(
        name: str, metrics: Sequence[Column], support: Column
    ) -> Column:
        metric_columns = (
            value.alias(key)
            for key, value in zip(_REPORT_METRICS, metrics, strict=True)
        )
        return struct(
            lit(name).alias("row_name"), *metric_columns, support.alias("support")
        )

    legitimate_metrics = compute_class_metrics(tn, fn, fp)
    fraud_metrics = compute_class_metrics(tp, fp, fn)
    metric_pairs = list(zip(legitimate_metrics, fraud_metrics, strict=True))
    null_metric = lit(None).cast("double")
    report_rows = array(
        build_report_row("legitimate", legitimate_metrics, tn + fp),
        build_report_row("fraud", fraud_metrics, tp + fn),
        build_report_row(
            "accuracy", [null_metric, null_metric, (tn + tp) / total], total
        ),
        build_report_row("macro_avg", [(a + b) / 2 for a, b in metric_pairs], total),
        build_report_row(
            "weighted_avg",
            [(a * (tn + fp) + b * (tp + fn)) / total for a, b in metric_pairs],
            total,
        ),
    )
    return (
        predictions_df.agg(*confusion_matrix_aggregates())
        .filter(total > 0)
        .select(inline(report_rows))
    )
