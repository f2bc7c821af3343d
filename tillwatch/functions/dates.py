"""Hourly log step conversions and ISO 8601 parsing, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_from_unix_date,
    floor,
    lit,
    substring,
    timestamp_seconds,
    unix_seconds,
    when,
)

# Step 1 is the first hour of this date, in UTC.
FIRST_DATE = date(2025, 10, 23)
STEPS_PER_DAY = 24

_SECONDS_PER_DAY = 86_400
_SECONDS_PER_STEP = _SECONDS_PER_DAY // STEPS_PER_DAY
_HOUR = r"(?:[01]\d|2[0-3])"
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME = rf"[T ]{_HOUR}:[0-5]\d(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]{_HOUR}:[0-5]\d)?"


def day_of_step(step: Column) -> Column:
    """Return a step's zero-based day index: steps 1 to 24 are day 0, and step 0 is day -1."""
    return floor((step.cast("long") - 1) / STEPS_PER_DAY).cast("int")


def step_to_date(step: Column, first_date: date = FIRST_DATE) -> Column:
    """Convert a step to its calendar date."""
    return date_add(lit(first_date), day_of_step(step))


def step_to_timestamp(step: Column, first_date: date = FIRST_DATE) -> Column:
    """Convert a step to the timestamp at the start of its hour."""
    start_epoch_hour = STEPS_PER_DAY * (first_date - date(1970, 1, 1)).days
    return timestamp_seconds(
        (step.cast("long") - 1 + start_epoch_hour) * _SECONDS_PER_STEP
    )


def day_of_date(ingest_date: date, first_date: date = FIRST_DATE) -> int:
    """Return a date's zero-based day index relative to ``first_date``."""
    return (ingest_date - first_date).days


def is_in_day_range(step: Column, start_day: int, end_day: int) -> Column:
    """Check whether a step is in an inclusive day range, in a form that allows filter pushdown."""
    return step.between(STEPS_PER_DAY * start_day + 1, STEPS_PER_DAY * (end_day + 1))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor(unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def parse_iso_date(text: Column, *, allow_time: bool = True) -> Column:
    """Parse the date from an ISO date or timestamp string, returning null if it is invalid."""
    pattern = rf"{_ISO_DATE}(?:{_ISO_TIME})?\z" if allow_time else rf"{_ISO_DATE}\z"
    return when(text.rlike(pattern), substring(text, 1, 10).try_cast("date"))


def written_hour(text: Column) -> Column:
    """Extract an ISO string's hour, ignoring its UTC offset: 0 if date-only, null if invalid."""
    hour = coalesce(substring(text, 12, 2).try_cast("int"), lit(0))
    return when(parse_iso_date(text).isNotNull(), hour)
