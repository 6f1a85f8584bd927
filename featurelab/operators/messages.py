"""Click event serialization: UTF-8 JSON messages keyed by the user id as a decimal string."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from featurelab.functions.numeric import finite_or_null
from featurelab.functions.strict_json import as_integer, as_number, as_string, get_field
from featurelab.functions.times import (
    calendar_features,
    format_event_time,
    parse_event_time,
)
from featurelab.operators.parsing import with_json_object
from featurelab.schemas import DOUBLE, EVENT_SCHEMA, STRING, TIMESTAMP

STATUS_OK = "ok"
STATUS_MALFORMED = "malformed"


def message_key(key: Column) -> Column:
    """Serialize the key as a UTF-8 encoded string, preserving nulls."""
    return key.cast("string").cast("binary")


def encode_events(events: DataFrame, key: str = "user_id") -> DataFrame:
    """Serialize events to `msg_key` and `msg_value`, keeping all fields. NaN and ±inf are null."""
    fields = F.struct(
        *[_serialize_field(field).alias(field.name) for field in EVENT_SCHEMA]
    )
    value = F.to_json(fields, {"ignoreNullFields": "false"}).cast("binary")
    return events.withColumns({"msg_key": message_key(F.col(key)), "msg_value": value})


def decode_events(messages: DataFrame) -> DataFrame:
    """Deserialize `msg_value`, adding `status` and the typed event fields.

    A message is malformed unless it is valid UTF-8 containing one strict JSON object. In a
    well-formed message, a missing or mistyped field is null and does not affect other fields.
    """
    decoded = messages.withColumn(
        "_text", F.try_validate_utf8(F.col("msg_value").cast("string"))
    )
    event = F.col("_event")
    return with_json_object(decoded, "_event", "_text", EVENT_SCHEMA.names).select(
        *messages.columns,
        F.when(event.isNull(), STATUS_MALFORMED).otherwise(STATUS_OK).alias("status"),
        *[
            _deserialize_field(get_field(event, field.name), field).alias(field.name)
            for field in EVENT_SCHEMA
        ],
    )


def with_click_columns(events: DataFrame) -> DataFrame:
    """Derive the click columns `click_ts` and calendar features from `business_ts`."""
    event_time = F.col("business_ts")
    return events.withColumns({"click_ts": event_time, **calendar_features(event_time)})


def _serialize_field(field: StructField) -> Column:
    value = F.col(field.name)
    if field.dataType == TIMESTAMP:
        return format_event_time(value)
    return finite_or_null(value) if field.dataType == DOUBLE else value


def _deserialize_field(value: Column, field: StructField) -> Column:
    if field.dataType == TIMESTAMP:
        return parse_event_time(as_string(value))
    if field.dataType == STRING:
        return as_string(value)
    if field.dataType == DOUBLE:
        return as_number(value)
    return as_integer(value).try_cast(field.dataType)
