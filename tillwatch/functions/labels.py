"""Column expressions for fraud flags, predicted classes and analyst labels."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get_json_object, isnan, lit, when

FRAUD_THRESHOLD = 0.5

_JSON_INTEGER = r"\A-?(?:0|[1-9]\d*+)\z"
_JSON_STRING = r'\A"(?:[^"\\]++|\\.)*+"\z'


def flag_is_set(flag: Column) -> Column:
    """Cast a 0/1 flag to boolean, treating null as false."""
    return coalesce(flag.cast("boolean"), lit(False))


def fraud_class(flag: Column) -> Column:
    """Return 1 for any nonzero flag and 0 for zero, preserving nulls."""
    return flag.cast("boolean").cast("int")


def is_fraud_score(probability: Column, threshold: float = FRAUD_THRESHOLD) -> Column:
    """Classify a probability at or above the threshold as fraud. NaN is never fraud."""
    return (probability >= threshold) & ~isnan(probability)


def parse_label(route: Column, raw_label: Column) -> Column:
    """Parse a request's label as a boolean, returning null if it is invalid for the route.

    All routes accept ``1``, ``true``, ``0`` and ``false``. The web form also sends ``True`` and
    ``False``. The API accepts any JSON integer or string; of the strings, only ``"1"`` and
    ``"true"`` (case-insensitive) mean fraud.
    """
    is_api = route == "api"
    return (
        when(raw_label.isin("1", "true", "0", "false"), raw_label.isin("1", "true"))
        .when((route == "form") & raw_label.isin("True", "False"), raw_label == "True")
        .when(is_api & raw_label.rlike(_JSON_INTEGER), raw_label != "-0")
        .when(
            is_api & raw_label.rlike(_JSON_STRING),
            get_json_object(raw_label, "$").rlike(r"(?i)\A(?:1|true)\z"),
        )
    )
