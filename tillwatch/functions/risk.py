"""Rule-based risk indicators, shown to analysts alongside the model score."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tillwatch.functions.labels import is_fraud_score
from tillwatch.functions.numbers import nan_to_null
from tillwatch.schemas import RISKY_TYPES

LARGE_AMOUNT = 100_000
HIGH_RISK_PROBABILITY = 0.7


def risk_indicators(large_amount: float = LARGE_AMOUNT) -> list[Column]:
    """Return four boolean indicators for a master row. Each is false if an input is null or NaN."""
    had_positive_balance = nan_to_null(col("oldbalanceorg")) > 0
    rules = {
        "account_emptied": had_positive_balance & (col("newbalanceorig") == 0),
        "large_amount": nan_to_null(col("amount")) > large_amount,
        "risky_type": col("type").isin(*RISKY_TYPES),
        "source_flagged": col("isflaggedfraud"),
    }
    return [coalesce(rule, lit(False)).alias(name) for name, rule in rules.items()]


def rule_score() -> Column:
    """Return the fraction of risk indicators that a master row triggers. Requires no model."""
    indicators = risk_indicators()
    return sum(indicator.cast("int") for indicator in indicators) / len(indicators)


def risk_band(probability: Column) -> Column:
    """Bucket a probability: ``high`` from 0.7, ``medium`` from the fraud threshold, or ``low``."""
    return (
        when(is_fraud_score(probability, HIGH_RISK_PROBABILITY), "high")
        .when(is_fraud_score(probability), "medium")
        .otherwise("low")
    )
