"""Column names, categorical values and table schemas."""

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from keyword arguments, optionally appending them to a ``base`` schema."""
    base_fields = base.fields if base else []
    return StructType(
        [*base_fields, *(StructField(*column) for column in columns.items())]
    )


class LogField(NamedTuple):
    """A log column, with its CSV/JSON name (``spelling``) and its alternate name (``alias``)."""

    name: str
    data_type: DataType
    spelling: str
    alias: str


LOG_FIELDS = (
    LogField("step", INT, "step", "time_ind"),
    LogField("type", STRING, "type", "transac_type"),
    LogField("amount", DOUBLE, "amount", "amount"),
    LogField("nameorig", STRING, "nameOrig", "src_acc"),
    LogField("oldbalanceorg", DOUBLE, "oldbalanceOrg", "src_bal"),
    LogField("newbalanceorig", DOUBLE, "newbalanceOrig", "src_new_bal"),
    LogField("namedest", STRING, "nameDest", "dst_acc"),
    LogField("oldbalancedest", DOUBLE, "oldbalanceDest", "dst_bal"),
    LogField("newbalancedest", DOUBLE, "newbalanceDest", "dst_new_bal"),
    LogField("isfraud", INT, "isFraud", "is_fraud"),
    LogField("isflaggedfraud", INT, "isFlaggedFraud", "is_flagged_fraud"),
)

LOG_COLUMNS = tuple(field.name for field in LOG_FIELDS)
SOURCE_COLUMN_NAMES = {field.name: field.spelling for field in LOG_FIELDS}
MONEY_COLUMNS = tuple(field.name for field in LOG_FIELDS if field.data_type == DOUBLE)
TEXT_COLUMNS = tuple(field.name for field in LOG_FIELDS if field.data_type == STRING)
FLAG_COLUMNS = ("isfraud", "isflaggedfraud")
DETAIL_COLUMNS = tuple(name for name in LOG_COLUMNS if name not in FLAG_COLUMNS)

# Two rows are the same transaction if they match on these columns.
NATURAL_KEY = ("ingest_date", "step", "type", "amount", "nameorig", "namedest")

# The source system's transaction types, in model feature order,
# and the two outbound types in which fraud occurs.
KNOWN_TYPES = ("CASH_OUT", "PAYMENT", "CASH_IN", "TRANSFER", "DEBIT")
RISKY_TYPES = ("TRANSFER", "CASH_OUT")

_LOG_TYPES = {field.name: field.data_type for field in LOG_FIELDS}
_MASTER_TYPES = _LOG_TYPES | dict.fromkeys(FLAG_COLUMNS, BOOLEAN)

TRANSACTION_LOG = build_schema(log_id=LONG, **_LOG_TYPES)
FILE_LINES = build_schema(file_name=STRING, line_no=LONG, line_text=STRING)
TRANSACTIONS = build_schema(
    id=LONG, **_MASTER_TYPES, ingest_date=DATE, source_file=STRING, created_at=TIMESTAMP
)
PREDICTIONS = build_schema(
    id=LONG,
    transaction_id=LONG,
    prediction=BOOLEAN,
    actual_label=BOOLEAN,
    predict_proba=DOUBLE,
    prediction_time=TIMESTAMP,
    created_at=TIMESTAMP,
)
AUDIT_ROWS = build_schema(PREDICTIONS, **_MASTER_TYPES)
LABEL_UPDATES = build_schema(
    update_id=LONG,
    route=STRING,
    prediction_id=LONG,
    transaction_id=LONG,
    label_text=STRING,
    received_at=TIMESTAMP,
)
SCORE_REQUESTS = build_schema(request_id=LONG, received_at=TIMESTAMP, body=STRING)
TRAINING_RUNS = build_schema(
    run_id=STRING,
    finished_at=TIMESTAMP,
    training_date=DATE,
    n_estimators=INT,
    max_depth=INT,
    learning_rate=DOUBLE,
    subsample=DOUBLE,
    colsample_bytree=DOUBLE,
    train_rows=LONG,
    feature_count=INT,
)
VALIDATION_SCORES = build_schema(
    run_id=STRING,
    transaction_id=LONG,
    isfraud=BOOLEAN,
    candidate_proba=DOUBLE,
    incumbent_proba=DOUBLE,
)
MODEL_FEATURES = build_schema(
    feature_name=STRING, feature_no=LONG, center=DOUBLE, spread=DOUBLE
)
MODEL_NODES = build_schema(
    tree_no=LONG,
    node_no=LONG,
    feature_name=STRING,
    split_value=DOUBLE,
    left_node=LONG,
    right_node=LONG,
    missing_node=LONG,
    leaf_value=DOUBLE,
)
FITTED_NODES = build_schema(
    MODEL_NODES, row_count=LONG, gradient_sum=DOUBLE, hessian_sum=DOUBLE
)
PLANNED_DRIFT_CHECKS = build_schema(
    ingest_date=DATE, reference_date=DATE, reference_kind=STRING, status=STRING
)
DRIFT_RESULTS = build_schema(
    PLANNED_DRIFT_CHECKS, drifted_columns=INT, critical=BOOLEAN
)
RETRAINING_SCHEDULE = build_schema(
    ingest_date=DATE,
    reference_date=DATE,
    drifted_columns=INT,
    retrain=BOOLEAN,
    training_date=DATE,
)

INPUT_TABLES = {
    "transaction_log": TRANSACTION_LOG,
    "log_lines": FILE_LINES,
    "export_lines": FILE_LINES,
    "all_transactions": TRANSACTIONS,
    "predictions": PREDICTIONS,
    "label_updates": LABEL_UPDATES,
    "score_requests": SCORE_REQUESTS,
    "training_runs": TRAINING_RUNS,
    "validation_scores": VALIDATION_SCORES,
    "model_features": MODEL_FEATURES,
    "model_nodes": MODEL_NODES,
}
