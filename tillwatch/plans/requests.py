"""Process JSON scoring requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, parse_json, when
from pyspark.sql.types import VariantType

from tillwatch.functions.text import normalized_type
from tillwatch.learning.scorers import score
from tillwatch.operators.requests import (
    is_valid_record,
    summarize_requests,
    unpack_requests,
)
from tillwatch.operators.validation import ValidationResult
from tillwatch.plans.screening import write_validation_result
from tillwatch.schemas import DOUBLE, INT, LONG, STRING, build_schema
from tillwatch.session import materialize, run_concurrently
from tillwatch.sources.table import Table
from tillwatch.sources.warehouse import Warehouse

RESPONSE_SCHEMA = build_schema(
    request_id=LONG,
    record_no=INT,
    record=VariantType(),
    predict_proba=DOUBLE,
    prediction=INT,
)
REQUEST_SUMMARY_SCHEMA = build_schema(
    request_id=LONG,
    status=STRING,
    scored_records=LONG,
    rejected_records=LONG,
    predicted_frauds=LONG,
    max_proba=DOUBLE,
    responses_load=STRING,
)

_RAW_RECORD_COLUMNS = ("request_id", "record_no", "record", "problems")


def responses(warehouse: Warehouse) -> Table:
    """Return the JSON Lines table of scored records, which retain all their input fields."""
    return Table(
        warehouse.spark,
        f"{warehouse.root}/responses",
        RESPONSE_SCHEMA,
        file_format="json",
    )


def request_summaries(warehouse: Warehouse) -> Table:
    """Return the summary table: one row per processed request, referencing its response load."""
    return Table(
        warehouse.spark, f"{warehouse.root}/request_summaries", REQUEST_SUMMARY_SCHEMA
    )


def validate_and_store_requests(
    warehouse: Warehouse, requests: DataFrame
) -> ValidationResult:
    """Store valid records, including extra fields, and quarantine invalid bodies and records."""
    records = materialize(unpack_requests(requests).select(*_RAW_RECORD_COLUMNS))
    is_valid = is_valid_record()
    result = ValidationResult(
        records.filter(is_valid).drop("problems"), records.filter(~is_valid)
    )
    return write_validation_result(warehouse, "request_records", result)


def answer_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Score unprocessed requests and return all their records.

    Rejected records have ``problems`` set and nulls for ``type``, ``amount`` and the score.
    Summaries are written last; a request only counts as processed once its summary exists.
    """
    model = warehouse.models.load(warehouse.models.serving())
    summaries = request_summaries(warehouse)
    if summaries.is_written():
        # Ids increase over time, so this lower bound lets the scan skip nearly all older summaries.
        min_request_id = requests.agg(F.min("request_id")).first()[0]
        processed = summaries.read().filter(col("request_id") >= min_request_id)
        requests = requests.dropDuplicates(["request_id"]).join(
            processed, "request_id", "left_anti"
        )
    is_valid = is_valid_record()
    result_columns = {
        "type": normalized_type(col("type")),
        "amount": col("amount"),
        "predict_proba": col("predict_proba"),
        "prediction": col("prediction").cast("int"),
    }
    records = materialize(
        score(unpack_requests(requests), model).select(
            *_RAW_RECORD_COLUMNS,
            *(
                when(is_valid, value).alias(name)
                for name, value in result_columns.items()
            ),
        )
    )
    accepted = records.filter(is_valid).withColumn("record", parse_json("record"))
    rejected = records.filter(~is_valid).drop(*result_columns)
    last_committed_load = summaries.high_water_mark("responses_load")
    response_load, _ = run_concurrently(
        warehouse.spark,
        lambda: responses(warehouse).append_new(
            accepted, ["request_id"], after=last_committed_load
        ),
        lambda: warehouse.quarantine("requests").append_new(rejected, ["request_id"]),
    )
    summaries.append(
        summarize_requests(records).withColumn("responses_load", lit(response_load))
    )
    return records
