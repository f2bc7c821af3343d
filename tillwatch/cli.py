"""CLI for running queries on input tables, and batch or streaming jobs against a warehouse."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from tillwatch.bounded import create_local_df
from tillwatch.learning.boosting import DEFAULT_SETTINGS, BoostSettings
from tillwatch.operators import audit, lineage
from tillwatch.operators.drift import DriftRules
from tillwatch.plans import (
    auditing,
    daily,
    exploration,
    ingestion,
    master,
    reviews,
    serving,
    training,
)
from tillwatch.plans.monitoring import check_latest_snapshot
from tillwatch.plans.publishing import AuditTables
from tillwatch.plans.scoring import report_scoring, score_log
from tillwatch.queries.catalog import all_queries
from tillwatch.schemas import (
    LABEL_UPDATES,
    LONG,
    SCORE_REQUESTS,
    TRANSACTION_LOG,
    build_schema,
)
from tillwatch.session import build_session
from tillwatch.sources.csv_folder import read_csv_lines
from tillwatch.sources.inputs import read_source, stream_files, with_source_file
from tillwatch.sources.models import load_features
from tillwatch.sources.warehouse import INHERITABLE, Warehouse
from tillwatch.streaming import closing, drift, loop, requests, transactions

# Maps each stream name to its start function and the schema of its input Parquet files.
_FILE_STREAMS = {
    "ingest": (transactions.start_ingest, TRANSACTION_LOG),
    "counts": (transactions.start_daily_counts, TRANSACTION_LOG),
    "score": (transactions.start_scoring, TRANSACTION_LOG),
    "drift": (drift.start_monitoring, TRANSACTION_LOG),
    "labels": (requests.start_labeling, LABEL_UPDATES),
    "requests": (requests.start_answering, SCORE_REQUESTS),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command, then show its result or wait for its stream to terminate."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    if options.command == "query":
        result = _run_query(spark, options)
    else:
        warehouse = Warehouse(
            spark, options.warehouse, options.data_dir, options.inherit
        )
        result = options.run(warehouse, options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show(options.rows)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    result_df = all_queries()[options.name](spark, options.data_dir)
    return result_df.write.parquet(options.output) if options.output else result_df


def _run_partition(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Overwrite the partitioned log with data from a directory of raw CSV files."""
    lines_df = read_csv_lines(warehouse.spark, options.csv_folder)
    return ingestion.partition_log_files(warehouse, lines_df)


def _run_explore(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Write data profiling reports for the transaction log."""
    return exploration.explore(warehouse, _read_log(warehouse, options))


def _run_train(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Train an initial model on the log's ground-truth labels."""
    training.train_first_model(
        warehouse, _read_log(warehouse, options), _settings(options)
    )
    return warehouse.report("test_auc").read()


def _run_retrain(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Retrain from predictions and reviews, and promote the model if it performs better."""
    run = training.retrain(
        warehouse,
        _settings(options),
        min_gain=options.min_gain,
        reviewed_only=options.reviewed_only,
        budget=options.budget,
    )
    print(run or "no data")


def _run_refit(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Refit the serving model's trees on the master table's ground-truth labels."""
    if (serving_model := warehouse.models.serving()) is None:
        raise FileNotFoundError(f"no model is in service in {warehouse.root}")
    features = load_features(warehouse.spark, serving_model.path)
    return training.export_model(warehouse, features, _settings(options))


def _run_try(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Evaluate a candidate against the serving model, and promote it if it performs better."""
    if options.formula:
        model_dir = warehouse.models.save(options.formula, {})
    else:
        model_dir = options.model or serving.train_logistic(warehouse)
    serving.evaluate_candidate_model(
        warehouse, model_dir, _read_log(warehouse, options), force=options.force
    )
    return warehouse.report("trial_auc").read()


def _run_lineage(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Write each prediction's lineage: the serving run and training date as of prediction time."""
    runs_df = warehouse.models.runs.read()
    preds_df = warehouse.predictions.read().select(
        "id", "transaction_id", "prediction_time"
    )
    lineage_df = lineage.with_training_date(
        lineage.with_serving_run(preds_df, runs_df), runs_df
    )
    return warehouse.report("lineage").replace(lineage_df)


def _run_baseline(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Evaluate the serving model against the master table's ground-truth labels."""
    return training.measure_baseline(warehouse)


def _run_ingest(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Snapshot every date of the log and load it into the master table."""
    return ingestion.ingest_slices(warehouse, _read_log(warehouse, options))


def _run_drift(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Check the latest snapshot for drift."""
    return check_latest_snapshot(warehouse, _rules(options))


def _score(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Score all unscored log rows and store the predictions."""
    scored_rows = score_log(warehouse, with_source_file(_read_log(warehouse, options)))
    return report_scoring(warehouse, scored_rows)


def _run_daily(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Ingest one date, check it for drift, retrain if needed, and score it."""
    log_df = _read_log(warehouse, options) if options.log else None
    return daily.run_day(
        warehouse,
        log_df,
        options.date,
        _settings(options),
        _rules(options),
        options.csv_log,
    )


def _run_label(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Merge label updates by prediction id and by transaction id."""
    updates_df = read_source(warehouse.spark, LABEL_UPDATES, options.updates)
    reviews.apply_label_updates(warehouse, updates_df)
    reviews.apply_transaction_labels(warehouse, updates_df)
    return reviews.label_metrics(warehouse)


def _run_audit(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Publish the dashboard and optionally export the audit lists as JSON."""
    if options.export:
        auditing.export_json(warehouse)
    return auditing.publish_dashboard(warehouse)


def _run_queue(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """List the next fraud predictions awaiting review."""
    queue_df = audit.review_queue(_read_audit_view(warehouse, options), options.size)
    return queue_df.orderBy("queue_rank")


def _page(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Show one page of each audit list."""
    page_df = audit.paginate_lists(
        _read_audit_view(warehouse, options), options.number, options.size
    )
    return page_df.orderBy("list_name", "row_no")


def _run_lookup(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Look up audit rows by prediction or transaction id."""
    if options.published:
        ids_df = create_local_df(
            warehouse.spark, zip(options.ids), build_schema(lookup_id=LONG)
        )
        return AuditTables(warehouse, options.database).look_up(ids_df)
    return auditing.look_up(warehouse, options.ids)


def _tables(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Append new rows to the catalog audit tables, replace or drop a date, or compact them."""
    tables = AuditTables(warehouse, options.database, options.buckets)
    master_table = warehouse.transactions
    predictions_df = reviews.labeled_predictions(warehouse)
    if options.renew:
        tables.replace_date(
            options.renew, master_table.read([options.renew]), predictions_df
        )
    elif options.drop:
        tables.drop_date(options.drop)
    elif options.compact:
        tables.compact()
    else:
        tables.append(master_table.read(), predictions_df)
    return tables.changes.read().orderBy(desc("load_no"))


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Run SQL against the catalog audit tables."""
    AuditTables(warehouse, options.database)
    return warehouse.spark.sql(options.statement)


def _run_delete(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Delete one date's transactions and their predictions."""
    master.delete_date(warehouse, options.date)


def _run_compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compact small files in the tables that streams append to."""
    warehouse.compact()


def _run_stream(warehouse: Warehouse, options: argparse.Namespace) -> StreamingQuery:
    """Start a streaming job on Parquet files arriving in a directory."""
    start_stream, schema = _FILE_STREAMS[options.kind]
    stream_df = stream_files(
        warehouse.spark, options.inbox, schema, options.files_per_batch
    )
    return start_stream(warehouse, stream_df, options.every)


def _run_close(warehouse: Warehouse, options: argparse.Namespace) -> StreamingQuery:
    """Stream the log from a directory, finalize completed days and retain late-arriving rows."""
    log_df = stream_files(
        warehouse.spark, options.inbox, TRANSACTION_LOG, options.files_per_batch
    )
    return closing.start_closing(
        warehouse, log_df, options.every, options.delay_hours, options.lead_hours
    )


def _run_days(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Show counts for closed and open days, including late-arriving rows."""
    return closing.summarize_daily_counts(warehouse).orderBy("ingest_date")


def _run_publish(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Publish complete days of the log for the loop command to process."""
    loop.publish_slices(warehouse, _read_log(warehouse, options))


def _run_loop(warehouse: Warehouse, options: argparse.Namespace) -> StreamingQuery:
    """Run ingestion, drift checks, retraining and scoring for each published day."""
    return loop.start_loop(
        warehouse, options.every, _settings(options), _rules(options)
    )


def _read_audit_view(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    if options.published:
        return AuditTables(warehouse, options.database).audit_view()
    return auditing.get_current_audit_view(warehouse)


def _read_log(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    if options.log:
        return read_source(warehouse.spark, TRANSACTION_LOG, options.log)
    return warehouse.log.read().select(TRANSACTION_LOG.names)


def _settings(options: argparse.Namespace) -> BoostSettings:
    return BoostSettings(
        options.trees, options.max_depth, local_rows=options.local_rows
    )


def _rules(options: argparse.Namespace) -> DriftRules:
    return DriftRules(ignored_columns=tuple(options.ignore))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwatch", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--rows", type=int, default=100, help="most rows of a result to show"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    query = commands.add_parser(
        "query", help="Run a query over a folder of input tables."
    )
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="new folder for the result, instead of showing it"
    )

    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(6))
    base_args, log_args, tree_args, drift_args, trigger_args, db_args = parent_parsers
    base_args.add_argument("warehouse", help="folder of the warehouse")
    base_args.add_argument(
        "--data-dir", help="input tables that the warehouse starts as a copy of"
    )
    base_args.add_argument(
        "--inherit", nargs="+", choices=INHERITABLE, default=INHERITABLE
    )
    log_args.add_argument(
        "--log", help="Parquet log; by default the warehouse's partitioned log"
    )
    tree_args.add_argument("--trees", type=int, default=DEFAULT_SETTINGS.trees)
    tree_args.add_argument("--max-depth", type=int, default=DEFAULT_SETTINGS.max_depth)
    tree_args.add_argument(
        "--local-rows", type=int, default=0, help="fit this few rows without jobs"
    )
    drift_args.add_argument(
        "--ignore", nargs="+", default=(), help="columns not to check for drift"
    )
    trigger_args.add_argument(
        "--every", help="such as '5 minutes'; by default stop when caught up"
    )
    db_args.add_argument(
        "--database", default="audit", help="where the catalog lists the tables"
    )
    audit_args = argparse.ArgumentParser(add_help=False, parents=[db_args])
    audit_args.add_argument(
        "--published", action="store_true", help="read the named audit tables"
    )

    def add_job(
        name: str, run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, parents=[base_args, *parents], help=inspect.getdoc(run)
        )
        command.set_defaults(run=run)
        return command

    add_job("partition", _run_partition).add_argument("csv_folder")
    add_job("explore", _run_explore, log_args)
    add_job("train", _run_train, log_args, tree_args)
    retrain = add_job("retrain", _run_retrain, tree_args)
    retrain.add_argument("--min-gain", type=float, default=0.0)
    retrain.add_argument("--reviewed-only", action="store_true")
    retrain.add_argument("--budget", type=int, help="most predictions to learn from")
    add_job("refit", _run_refit, tree_args)
    try_parser = add_job("try", _run_try, log_args)
    candidate = try_parser.add_mutually_exclusive_group(required=True)
    candidate.add_argument(
        "--logistic", action="store_true", help="fit one to the master table"
    )
    candidate.add_argument("--formula", help="a fraud probability in Spark SQL")
    candidate.add_argument("--model", help="folder of a saved model")
    try_parser.add_argument(
        "--force", action="store_true", help="serve it even if it is no better"
    )
    add_job("baseline", _run_baseline)
    add_job("lineage", _run_lineage)
    add_job("ingest", _run_ingest, log_args)
    add_job("drift", _run_drift, drift_args)
    add_job("score", _score, log_args)
    daily_parser = add_job("daily", _run_daily, log_args, tree_args, drift_args)
    daily_parser.add_argument("--date", type=date.fromisoformat)
    daily_parser.add_argument(
        "--csv-log", help="CSV files to fall back to if the date has no folder"
    )
    add_job("label", _run_label).add_argument(
        "updates", help="Parquet table of label requests"
    )
    add_job("audit", _run_audit).add_argument("--export", action="store_true")
    add_job("queue", _run_queue, audit_args).add_argument(
        "--size", type=int, default=50
    )
    page = add_job("page", _page, audit_args)
    page.add_argument("number", type=int)
    page.add_argument("--size", type=int, default=20)
    add_job("lookup", _run_lookup, audit_args).add_argument("ids", type=int, nargs="+")
    tables = add_job("tables", _tables, db_args)
    tables.add_argument(
        "--buckets", type=int, help="fixed by the first load; default: the cores"
    )
    action = tables.add_mutually_exclusive_group()
    action.add_argument(
        "--renew", type=date.fromisoformat, help="take a date with its new labels"
    )
    action.add_argument("--drop", type=date.fromisoformat)
    action.add_argument("--compact", action="store_true")
    add_job("sql", _sql, db_args).add_argument("statement")
    add_job("delete", _run_delete).add_argument("date", type=date.fromisoformat)
    add_job("compact", _run_compact)
    add_job("publish", _run_publish, log_args)
    add_job("loop", _run_loop, tree_args, drift_args, trigger_args)
    stream = add_job("stream", _run_stream, trigger_args)
    stream.add_argument("kind", choices=_FILE_STREAMS)
    stream.add_argument("inbox")
    stream.add_argument("--files-per-batch", type=int)
    close = add_job("close", _run_close, trigger_args)
    close.add_argument("inbox")
    close.add_argument("--files-per-batch", type=int)
    close.add_argument("--delay-hours", type=int, default=closing.DEFAULT_DELAY_HOURS)
    close.add_argument(
        "--lead-hours", type=int, help="set aside rows timed further ahead of now"
    )
    add_job("days", _run_days)
    return parser
