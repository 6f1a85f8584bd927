"""Input table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()


def schema_of(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


CLICK_KEY = ("user_id", "product_id", "click_ts")
CLICK_MEASURES = ("click_duration", "page_views", "purchase_amt")
CLICK_CATEGORIES = ("device_type", "product_category")

CLICK_SCHEMA = schema_of(
    user_id=BIGINT,
    product_id=BIGINT,
    click_ts=TIMESTAMP,
    click_duration=DOUBLE,
    page_views=INT,
    purchase_amt=DOUBLE,
    device_type=STRING,
    product_category=STRING,
    click_hour=INT,
    click_weekday=INT,
    click_month=INT,
)

# Event message fields, in serialization order.
EVENT_SCHEMA = schema_of(
    event_id=BIGINT,
    user_id=BIGINT,
    product_id=BIGINT,
    product_category=STRING,
    device_type=STRING,
    click_duration=DOUBLE,
    page_views=INT,
    purchase_amt=DOUBLE,
    business_ts=TIMESTAMP,
    producer_ts=TIMESTAMP,
)
ARRIVED_EVENT_SCHEMA = StructType([*EVENT_SCHEMA, StructField("arrived_ts", TIMESTAMP)])

MESSAGE_SCHEMA = schema_of(
    msg_offset=BIGINT,
    msg_partition=BIGINT,
    msg_key=BINARY,
    msg_value=BINARY,
    broker_ts=TIMESTAMP,
)

# The classifier's ordered feature columns, label column and class IDs.
FLOWER_MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
LABEL_COL = "target"
CLASSES = (0, 1, 2)

REQUEST_SCHEMA = schema_of(request_id=BIGINT, received_ts=TIMESTAMP, body=STRING)

TRAINING_RUN_SCHEMA = schema_of(
    run_id=BIGINT,
    started_ts=TIMESTAMP,
    reg_c=DOUBLE,
    solver=STRING,
    max_iter=INT,
    data_version=STRING,
    run_status=STRING,
)
RUN_METRIC_SCHEMA = schema_of(
    run_id=BIGINT, metric_name=STRING, metric_value=DOUBLE, logged_ts=TIMESTAMP
)
MODEL_VERSION_SCHEMA = schema_of(
    model_version=BIGINT, stage=STRING, registered_ts=TIMESTAMP, promoted_ts=TIMESTAMP
)

TABLE_SCHEMAS = {
    "click_log": CLICK_SCHEMA,
    "click_events": ARRIVED_EVENT_SCHEMA,
    "click_messages": MESSAGE_SCHEMA,
    "flower_samples": schema_of(
        sample_id=BIGINT,
        **dict.fromkeys(FLOWER_MEASURES, DOUBLE),
        target=DOUBLE,
        added_ts=TIMESTAMP,
    ),
    "flower_csv_lines": schema_of(file_id=BIGINT, line_no=BIGINT, line_text=STRING),
    "scoring_requests": REQUEST_SCHEMA,
    "training_runs": TRAINING_RUN_SCHEMA,
    "run_metrics": RUN_METRIC_SCHEMA,
    "run_scores": schema_of(
        run_id=BIGINT,
        row_no=BIGINT,
        split_name=STRING,
        target=INT,
        class_scores=ArrayType(DOUBLE),
    ),
    "model_versions": MODEL_VERSION_SCHEMA,
    "model_weights": schema_of(
        model_version=BIGINT,
        class_id=BIGINT,
        intercept=DOUBLE,
        **{f"w_{feature}": DOUBLE for feature in FLOWER_MEASURES},
    ),
}
