"""Model features: standardized money columns and one-hot encoded transaction types."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, zeroifnull

from tillwatch.bounded import prepare_lookup
from tillwatch.functions.numbers import finite_or_null
from tillwatch.functions.text import normalized_type
from tillwatch.operators.ordering import number_rows
from tillwatch.schemas import KNOWN_TYPES, MONEY_COLUMNS

INDICATOR_PREFIX = "type_"


class Feature(NamedTuple):
    """A money column with its scaling parameters, or a ``type_<TYPE>`` indicator."""

    name: str
    center: float | None = None
    spread: float | None = None


def fit_scaling(df: DataFrame) -> list[Feature]:
    """Compute the mean and population standard deviation of each money column's finite values.

    A constant column gets a spread of 1, so that it scales to 0.
    """

    def build_scaling_expr(name: str) -> Column:
        # Rounding can give a constant column a tiny nonzero stddev, so compare min and max instead.
        varies = f"min({name}) < max({name})"
        center = f"if({varies}, avg({name}), coalesce(min({name}), 0))"
        return expr(f"array({center}, if({varies}, stddev_pop({name}), 1))")

    finite_df = df.select(
        [finite_or_null(col(name)).alias(name) for name in MONEY_COLUMNS]
    )
    stats_row = finite_df.agg(*map(build_scaling_expr, MONEY_COLUMNS)).first()
    return [
        Feature(name, *stats)
        for name, stats in zip(MONEY_COLUMNS, stats_row, strict=True)
    ]


def fit_features(
    df: DataFrame, vocabulary: Sequence[str] = KNOWN_TYPES
) -> list[Feature]:
    """Return the scaled money features, then an indicator per vocabulary type except the first."""
    return fit_scaling(df) + [
        Feature(INDICATOR_PREFIX + name) for name in vocabulary[1:]
    ]


def feature_values(features: Sequence[Feature]) -> list[Column]:
    """Return a double column per feature: null for non-finite amounts, 0 for unknown features."""
    row_type = normalized_type(col("type"))

    def encode_feature(name: str, center: float | None, spread: float | None) -> Column:
        if name in MONEY_COLUMNS:
            return (finite_or_null(col(name)) - center) / (
                1.0 if spread == 0 else spread
            )
        if name.startswith(INDICATOR_PREFIX):
            return row_type.eqNullSafe(name.removeprefix(INDICATOR_PREFIX)).cast(
                "double"
            )
        return lit(0.0)

    return [encode_feature(*feature) for feature in features]


def build_feature_matrix(
    df: DataFrame,
    features: Sequence[Feature],
    *passthrough_cols: str,
    fill_missing: bool = False,
) -> DataFrame:
    """Select ``passthrough_cols`` and one column per feature, with feature names in lowercase.

    With ``fill_missing``, missing values are imputed with the fitted mean (0 after scaling).
    """
    feature_cols = []
    for feature, value in zip(features, feature_values(features), strict=True):
        if feature.name not in MONEY_COLUMNS:
            value = value.cast("int")
        elif fill_missing:
            value = zeroifnull(value)
        feature_cols.append(value.alias(feature.name.lower()))
    return df.select(*passthrough_cols, *feature_cols)


def fit_vocabulary(df: DataFrame) -> DataFrame:
    """Return distinct non-blank normalized types with a 1-based ``position`` by code point."""
    types_df = df.select(normalized_type(col("type")).alias("type")).distinct().dropna()
    return number_rows(types_df, ["type"], "position")


def encode_types(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One-hot encode types in sparse form using a vocabulary of any size, dropping its first type.

    Adds ``indicator_count``, plus the ``hot_index`` and ``hot_name`` of the row's active indicator.
    Both are null if no indicator matches.
    """
    indicators_df = vocabulary.filter(col("position") > 1).select(
        concat(lit(INDICATOR_PREFIX), "type").alias("hot_name"),
        (col("position") - 2).cast("int").alias("hot_index"),
    )
    join_key = concat(lit(INDICATOR_PREFIX), normalized_type(col("type")))
    return df.join(
        prepare_lookup(indicators_df), join_key == col("hot_name"), "left"
    ).withColumn("indicator_count", lit(indicators_df.count()))
