"""Join, deduplicate and reconcile the log, the master table and the predictions.

Natural keys match strings exactly and are null-safe: null equals null and NaN equals NaN.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    desc,
    lit,
    zeroifnull,
)

from tillwatch.functions.dates import step_to_date
from tillwatch.functions.labels import flag_is_set
from tillwatch.operators.ordering import get_first_per_key
from tillwatch.schemas import FLAG_COLUMNS, NATURAL_KEY

# Many master rows share a creation time, so the id is the tiebreaker.
CREATION_ORDER = ("created_at", "id")


def assign_ingest_dates(log_df: DataFrame) -> DataFrame:
    """Derive ``ingest_date`` from the step regardless of arrival time, dropping null steps."""
    step = col("step")
    return log_df.filter(step.isNotNull()).withColumn("ingest_date", step_to_date(step))


def with_boolean_flags(log_df: DataFrame, *, keep_missing: bool = False) -> DataFrame:
    """Cast flags to the master table's booleans; nulls become false unless ``keep_missing``."""
    return log_df.withColumns(
        {
            name: col(name).cast("boolean") if keep_missing else flag_is_set(col(name))
            for name in FLAG_COLUMNS
        }
    )


def filter_created_between(
    transactions_df: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Filter master rows by creation time. Both bounds are inclusive and optional."""
    if start is not None:
        transactions_df = transactions_df.filter(col("created_at") >= start)
    if end is not None:
        transactions_df = transactions_df.filter(col("created_at") <= end)
    return transactions_df


def resolve_ids(
    dated_df: DataFrame, transactions_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add each dated row's ``transaction_id``: the highest master id matching its natural key.

    Also adds ``match_count`` and any extra ``aggregates`` over the matching master rows. The
    master table is first aggregated to one row per key, so duplicate keys cannot fan out the join.
    """
    lookup_df = transactions_df.groupBy(
        *(col(c).alias(f"stored_{c}") for c in NATURAL_KEY)
    ).agg(
        F.max("id").alias("transaction_id"),
        count("*").alias("match_count"),
        *aggregates,
    )
    join_condition = [
        col(name).eqNullSafe(col(f"stored_{name}")) for name in NATURAL_KEY
    ]
    return (
        dated_df.join(lookup_df, join_condition, "left")
        .drop(*(f"stored_{name}" for name in NATURAL_KEY))
        .fillna({"match_count": 0})
    )


def get_first_rows_for_new_keys(
    dated_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Return the first dated row to arrive for each natural key not yet in the master table.

    Existing keys enter the same shuffle with a null ``log_id``, so they sort before any log row.
    """
    candidates_df = dated_df.unionByName(
        transactions_df.select(*NATURAL_KEY), allowMissingColumns=True
    )
    deduplicated_df = get_first_per_key(
        candidates_df, NATURAL_KEY, [asc_nulls_first("log_id")]
    )
    return deduplicated_df.filter(col("log_id").isNotNull())


def deduplicate_transactions(transactions_df: DataFrame) -> DataFrame:
    """Deduplicate master rows by natural key, keeping the row with the highest id."""
    return get_first_per_key(transactions_df, NATURAL_KEY, [desc("id")])


def drop_orphan_predictions(
    predictions_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Drop predictions that have no matching transaction."""
    ids_df = transactions_df.select(col("id").alias("transaction_id"))
    return predictions_df.join(ids_df, "transaction_id", "left_semi").select(
        predictions_df.columns
    )


def reconcile_dates(
    log_df: DataFrame, transactions_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Count log rows, stored and scored transactions, predictions and unstored keys per date."""
    stored_df = transactions_df.filter(col("ingest_date").isNotNull())
    in_log = col("in_log")
    load_counts_df = (
        assign_ingest_dates(log_df)
        .select(*NATURAL_KEY, lit(True).alias("in_log"))
        .unionByName(stored_df.select(*NATURAL_KEY, lit(False).alias("in_log")))
        .groupBy(*NATURAL_KEY)
        .agg(count_if(in_log).alias("logged"), count_if(~in_log).alias("stored"))
        .groupBy("ingest_date")
        .agg(
            F.sum("logged").alias("log_rows"),
            F.sum("stored").alias("stored_transactions"),
            count_if(col("stored") == 0).alias("lookup_misses"),
        )
    )
    prediction_counts_df = (
        predictions_df.groupBy(col("transaction_id").alias("id"))
        .count()
        .join(stored_df, "id")
        .groupBy("ingest_date")
        .agg(
            count("*").alias("scored_transactions"),
            F.sum("count").alias("stored_predictions"),
        )
    )
    return load_counts_df.join(prediction_counts_df, "ingest_date", "left").select(
        "ingest_date",
        "log_rows",
        "stored_transactions",
        zeroifnull("scored_transactions").alias("scored_transactions"),
        zeroifnull("stored_predictions").alias("stored_predictions"),
        "lookup_misses",
    )
