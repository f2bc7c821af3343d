"""Clean and validate raw input: CSV exports, JSON scoring batches and transaction types."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import exports, requests, validation
from tillwatch.plans.requests import validate_and_store_requests
from tillwatch.plans.screening import write_validation_result, quarantine_invalid_rows
from tillwatch.schemas import LOG_COLUMNS
from tillwatch.sources.inputs import read_input
from tillwatch.sources.warehouse import Warehouse

_PLACE = ("file_name", "line_no")


def clean_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV exports into one typed schema, regardless of column naming and order."""
    return exports.clean_exports(read_input(spark, data_dir, "export_lines"))


def validate_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate export rows against strict rules: positive amount, known type, numeric balances."""
    parsed = exports.parse_export_lines(read_input(spark, data_dir, "export_lines"))
    result = exports.split_exports_by_validity(exports.with_strict_checks(parsed))
    accepted, rejected = write_validation_result(
        Warehouse.scratch(spark), "export_rows", result
    )
    output_columns = (*_PLACE, *exports.STRICT_RULES, "is_valid")
    return accepted.select(*output_columns).union(rejected.select(*output_columns))


def export_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's hour and weekday, and whether its timestamp could be parsed."""
    df = exports.with_time_features(clean_export_rows(spark, data_dir))
    return df.select(
        *_PLACE, "amount", "src_acc", "dst_acc", "hour_of_day", "day_of_week", "parsed"
    )


def flatten_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten scoring batch records into log columns, accepting either field naming convention."""
    records = requests.unpack_requests(read_input(spark, data_dir, "score_requests"))
    return records.filter("is_object").select("request_id", "record_no", *LOG_COLUMNS)


def validate_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid records of all scoring batches and return all validation errors."""
    batches = read_input(spark, data_dir, "score_requests")
    return requests.list_validation_errors(
        validate_and_store_requests(Warehouse.scratch(spark), batches).rejected
    )


def normalize_types(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Normalize each log row's type. Unknown types are quarantined, or raise if ``strict``."""
    log = read_input(spark, data_dir, "transaction_log")
    quarantine_invalid_rows(
        Warehouse.scratch(spark),
        "unknown_types",
        log,
        "log_id",
        validation.unknown_type(),
    )
    normalized = validation.normalize_types(log, strict=strict)
    return normalized.select("log_id", "raw_type", "type", "status")
