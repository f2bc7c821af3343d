"""Audit lists for analysts: predictions joined to their transactions.

Most functions take the result of :func:`audit_view`. Every sort uses the prediction id as its final
tie-breaker, so each list is deterministic.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
    unix_micros,
    when,
)

from tillwatch.bounded import (
    broadcast_if_fits,
    collect_pushdown_values,
    literal_array,
    prepare_lookup,
)
from tillwatch.functions.numbers import format_fixed_point, nan_to_null
from tillwatch.functions.risk import risk_band, risk_indicators
from tillwatch.operators.ordering import (
    MAX_MERGED_ROWS,
    descending,
    get_first_per_key,
    number_rows,
    paginate_rows,
    get_top_rows,
    get_top_rows_per_group,
)
from tillwatch.schemas import DETAIL_COLUMNS, LOG_COLUMNS, PREDICTIONS
from tillwatch.session import materialize

RECENCY_COLUMNS = ("prediction_time", "id")
REPORT_TEXT_COLUMNS = (
    "amount_text",
    "probability_text",
    "percent_text",
    "label_status",
)


def audit_view(
    predictions: DataFrame, transactions: DataFrame, *extra_columns: str
) -> DataFrame:
    """Inner-join predictions to their transactions.

    ``id`` and ``created_at`` come from the prediction; ``extra_columns`` names additional
    prediction columns to keep. Both sides enter the join directly from a shuffle, so adaptive query
    execution can handle skew when one transaction has a large share of all predictions.
    """
    details = transactions.select(
        col("id").alias("transaction_id"),
        *LOG_COLUMNS,
        "ingest_date",
        col("created_at").alias("transaction_created_at"),
    )
    prediction_columns = [*PREDICTIONS.names, *extra_columns]
    joined = predictions.select(prediction_columns).join(details, "transaction_id")
    return joined.select(*prediction_columns, *details.columns[1:])


def newest_first() -> list[Column]:
    """Return the sort order of the audit lists."""
    return descending(RECENCY_COLUMNS)


def get_most_suspicious(
    view: DataFrame,
    limit: int,
    rank_col: str,
    recency_columns: Sequence[str] = RECENCY_COLUMNS,
) -> DataFrame:
    """Return the top pending predictions by probability, with NaN last and ties newest first."""
    pending = filter_by_label_status(view, "pending")
    scored = pending.withColumn("suspicion", nan_to_null(col("predict_proba")))
    return get_top_rows(scored, ["suspicion", *recency_columns], limit, rank_col).drop(
        "suspicion"
    )


def filter_by_label_status(view: DataFrame, label_filter: str) -> DataFrame:
    """Keep the ``labeled`` or the ``pending`` predictions; any other filter keeps them all."""
    if label_filter == "labeled":
        return view.filter(col("actual_label").isNotNull())
    if label_filter == "pending":
        return view.filter(col("actual_label").isNull())
    return view


def list_class_predictions(
    view: DataFrame,
    is_fraud: bool,
    label_filter: str = "all",
    limit: int | None = None,
    offset: int = 0,
) -> DataFrame:
    """List one class's predictions, newest first, assigning ``display_index`` after filtering."""
    filtered = filter_by_label_status(
        view.filter(col("prediction") == is_fraud), label_filter
    )
    return paginate_rows(filtered, RECENCY_COLUMNS, limit, offset, "display_index")


def with_report_text(view: DataFrame) -> DataFrame:
    """Add the amount, probability and review status formatted for reports."""
    probability = col("predict_proba")
    label = col("actual_label")
    return view.withColumns(
        {
            "amount_text": concat(lit("$"), format_fixed_point(col("amount"), 2)),
            "probability_text": format_fixed_point(probability, 2),
            "percent_text": concat(format_fixed_point(probability * 100, 1), lit("%")),
            "label_status": when(label, "Fraud")
            .when(~label, "Legit")
            .otherwise("Pending"),
        }
    )


def with_risk_indicators(view: DataFrame) -> DataFrame:
    """Add the four risk indicators and the probability's ``risk_band``."""
    band = risk_band(col("predict_proba"))
    return view.select("*", *risk_indicators(), band.alias("risk_band"))


def review_queue(view: DataFrame, queue_size: int = 50) -> DataFrame:
    """Return the most suspicious pending frauds, with their position among all predicted frauds.

    The queue is selected first. One pass over the sort keys then counts the frauds that fall
    between its entries in time, which gives their positions without a global sort. Only a queue
    larger than ``MAX_MERGED_ROWS`` falls back to sorting.
    """
    frauds = view.filter("prediction")
    if queue_size > MAX_MERGED_ROWS:
        numbered = number_rows(frauds, newest_first(), "original_index")
        return with_risk_indicators(
            get_most_suspicious(numbered, queue_size, "queue_rank")
        )
    queue = materialize(get_most_suspicious(frauds, queue_size, "queue_rank"))
    sort_key = array(coalesce(unix_micros("prediction_time"), lit(-(2**63))), "id")
    queue_keys = literal_array(
        [key for (key,) in queue.select(sort_key).collect()], "array<bigint>"
    )
    num_newer_entries = size(
        F.filter(queue_keys, lambda queue_key: queue_key > sort_key)
    )
    gap_counts = dict(frauds.groupBy(num_newer_entries).count().collect())
    positions = literal_array(
        list(accumulate(gap_counts.get(gap, 0) for gap in range(queue_size))), "bigint"
    )
    return with_risk_indicators(
        queue.withColumn("original_index", positions[num_newer_entries])
    )


def with_list_ranks(
    view: DataFrame, recency_columns: Sequence[str], queue_size: int = 50
) -> DataFrame:
    """Add ``display_index`` within each predicted class and ``queue_rank`` for queued rows."""
    frauds, non_frauds = (
        number_rows(
            view.filter(col("prediction") == is_fraud),
            descending(recency_columns),
            "display_index",
        )
        for is_fraud in (True, False)
    )
    ranks = get_most_suspicious(
        frauds, queue_size, "queue_rank", recency_columns
    ).select("id", "queue_rank")
    ranked = frauds.join(broadcast_if_fits(ranks, queue_size), "id", "left")
    return ranked.unionByName(non_frauds, allowMissingColumns=True)


def filter_misclassified(view: DataFrame) -> DataFrame:
    """Keep the predictions that differ from their actual label."""
    return view.filter(col("prediction") != col("actual_label"))


def get_most_confident_errors(view: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most confident misclassifications per ``error_kind``, with their ``case_rank``."""
    predicted_fraud = col("prediction")
    probability = nan_to_null(col("predict_proba"))
    error_kind = when(predicted_fraud, "false_positive").otherwise("false_negative")
    confidence = when(predicted_fraud, probability).otherwise(-probability)
    order = [confidence.desc_nulls_last(), *newest_first()]
    misclassified = filter_misclassified(view).withColumn("error_kind", error_kind)
    return get_top_rows_per_group(
        misclassified, "error_kind", order, limit, "case_rank"
    )


def paginate_lists(view: DataFrame, page: int = 1, page_size: int = 20) -> DataFrame:
    """Return one page (1-based) of each of the lists all, fraud, non_fraud and unlabeled.

    Adds ``list_name``, ``row_no``, the list's ``total`` row count and its number of ``pages``.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size count from 1")
    list_names = array(
        lit("all"),
        when(col("prediction"), "fraud").otherwise("non_fraud"),
        when(col("actual_label").isNull(), "unlabeled"),
    )
    # One row for each of the four lists, so this is safe to broadcast.
    totals = (
        view.groupBy("prediction", "actual_label")
        .count()
        .withColumn("list_name", explode(list_names))
        .groupBy("list_name")
        .agg(F.sum("count").alias("total"))
    )
    # Each list is a union of these disjoint states, so its top N rows are among the per-state top N.
    state = 2 * col("prediction").cast("int") + col("actual_label").isNull().cast("int")
    last_row = page * page_size
    top_per_state = get_top_rows_per_group(
        view.withColumn("state", state), "state", newest_first(), last_row
    )
    entries = top_per_state.select(
        *view.columns, explode(list_names).alias("list_name")
    )
    return (
        get_top_rows_per_group(entries, "list_name", newest_first(), last_row)
        .filter(col("row_no") > (page - 1) * page_size)
        .join(broadcast(totals), "list_name")
        .withColumn("row_no", col("row_no").cast("long"))
        .withColumn("pages", ceil(col("total") / page_size))
    )


def lookup_by_either_id(
    predictions: DataFrame, transactions: DataFrame, ids: DataFrame
) -> DataFrame:
    """Return the latest audit row matching each distinct ``lookup_id`` by prediction or transaction id.

    Both tables are filtered before the join to avoid shuffling them in full. Small id sets are
    pushed down as predicates, so scans can skip non-matching buckets, files and pages.
    """
    lookup_id = col("lookup_id")
    lookup_ids = prepare_lookup(
        ids.filter(lookup_id.isNotNull()).select("lookup_id").distinct()
    )
    if (pushdown_ids := collect_pushdown_values(lookup_ids)) is not None:
        # Use a separate scan per filter, because bucket pruning does not apply under an OR.
        id_filter, transaction_filter = (
            col(name).isin(pushdown_ids) for name in ("id", "transaction_id")
        )
        predictions = predictions.filter(id_filter).union(
            predictions.filter(transaction_filter)
        )
    keyed_predictions = predictions.withColumn(
        "lookup_id", explode(array("id", "transaction_id"))
    )
    matches = materialize(keyed_predictions.join(lookup_ids, "lookup_id", "left_semi"))
    transaction_ids = prepare_lookup(
        matches.selectExpr("transaction_id AS id").distinct()
    )
    if (
        pushdown_ids is not None
        and (pushdown_transaction_ids := collect_pushdown_values(transaction_ids))
        is not None
    ):
        transactions = transactions.filter(col("id").isin(pushdown_transaction_ids))
    candidates = audit_view(
        matches, transactions.join(transaction_ids, "id", "left_semi"), "lookup_id"
    )
    matched_on = (
        when(col("id") == lookup_id, "prediction")
        .when(col("transaction_id") == lookup_id, "transaction")
        .otherwise("none")
    )
    latest = get_first_per_key(candidates, ["lookup_id"], newest_first())
    return lookup_ids.join(latest, "lookup_id", "left").withColumn(
        "matched_on", matched_on
    )


def build_outcome_feed(view: DataFrame) -> DataFrame:
    """Build the external feed of reviewed predictions.

    The transactions' true class and lineage columns must not be exposed to external consumers.
    """
    is_misclassified = col("prediction") != col("actual_label")
    redacted = struct(
        col("transaction_id").alias("id"),
        *DETAIL_COLUMNS,
        col("transaction_created_at").alias("created_at"),
    )
    feed = filter_by_label_status(view, "labeled").select(
        when(is_misclassified, "incorrect").otherwise("correct").alias("source"),
        "id",
        "transaction_id",
        "prediction",
        "actual_label",
        when(is_misclassified, col("predict_proba")).alias("predict_proba"),
        "prediction_time",
        redacted.alias("transaction_data"),
    )
    return number_rows(feed, newest_first()).select("row_no", *feed.columns)


def summarize_review_progress(predictions: DataFrame) -> DataFrame:
    """Return counts and accuracy for the lists all, fraud and non_fraud; always three rows."""
    predicted = col("prediction")
    label = col("actual_label")

    def summarize_list(name: str, condition: Column) -> Column:
        return struct(
            lit(name).alias("list_name"),
            count_if(condition).alias("total_predictions"),
            count_if(condition & label.isNotNull()).alias("labeled_predictions"),
            count_if(condition & label.isNull()).alias("unlabeled_predictions"),
            avg(when(condition, predicted == label).cast("int")).alias("accuracy"),
        )

    list_filters = {"all": lit(True), "fraud": predicted, "non_fraud": ~predicted}
    summaries = array(
        *(summarize_list(name, condition) for name, condition in list_filters.items())
    )
    return predictions.agg(summaries.alias("lists")).select(inline("lists"))


def with_transaction_total(metrics: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add ``total_transactions``, the row count of the master table, to every row."""
    return metrics.withColumn(
        "total_transactions", transactions.agg(count("*")).scalar()
    )
