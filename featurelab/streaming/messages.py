"""Jobs that publish to, ingest, clean and audit the event topic."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.columns import all_of, first_failed_check, alias_columns
from featurelab.functions.numeric import is_positive
from featurelab.operators.cleaning import POSITIVE_MEASURES
from featurelab.operators.messages import (
    STATUS_MALFORMED,
    STATUS_OK,
    decode_events,
    encode_events,
    message_key,
    with_click_columns,
)
from featurelab.schemas import CLICK_SCHEMA, CLICK_KEY, EVENT_SCHEMA
from featurelab.sources.tables import load_table, stream_table
from featurelab.sources.topics import DEFAULT_TOPIC, FolderTopic, open_topic
from featurelab.streaming.arrivals import deduplicate_stream
from featurelab.streaming.runner import StreamRun

logger = logging.getLogger(__name__)

MESSAGE_POSITION_COLUMNS = ("msg_partition", "msg_offset")


def publish_events(
    events: DataFrame, run: StreamRun, topic_name: str = DEFAULT_TOPIC
) -> int:
    """Publish one message per event to the broker at `run.output`; return this run's count."""
    topic = open_topic(
        events.sparkSession, run.output, topic_name, f"{run.progress}/_receipts"
    )
    n_published = 0

    def publish_batch(messages: DataFrame, batch_label: str) -> bool:
        nonlocal n_published
        observation = Observation()
        if not topic.publish(
            messages.observe(observation, F.count("*").alias("n")), batch_label
        ):
            return False
        n_published += observation.get["n"]
        logger.info("published %d messages to %s", n_published, topic_name)
        return True

    run.execute(encode_events(events).select("msg_key", "msg_value"), publish_batch)
    return n_published


def land_events(messages: DataFrame, run: StreamRun) -> list[DataFrame]:
    """Append parsed events to `events` and quarantine unparseable messages in `malformed`.

    `arrived_ts` is set to the broker timestamp, so `events` can be a source for other streams.
    """
    is_ok = F.col("status") == STATUS_OK
    arrived_ts = F.col("broker_ts").alias("arrived_ts")
    return run.route(
        decode_events(messages).withColumn(
            "msg_value", F.when(~is_ok, F.col("msg_value"))
        ),
        events=lambda batch: batch.filter(is_ok).select(
            *MESSAGE_POSITION_COLUMNS, *EVENT_SCHEMA.names, arrived_ts
        ),
        malformed=lambda batch: batch.filter(~is_ok).select(
            *MESSAGE_POSITION_COLUMNS, "msg_key", "msg_value"
        ),
    )


def land_clean_clicks(messages: DataFrame, run: StreamRun) -> list[DataFrame]:
    """Append deduplicated valid clicks to `clicks` and record invalid messages in `rejected`."""
    is_rejected = F.col("reason").isNotNull()
    validated = parse_and_validate_clicks(messages)
    # Only rejected messages keep their partition and offset, giving each a unique dedup key.
    position_cols = [
        F.when(is_rejected, F.col(name)).alias(name)
        for name in MESSAGE_POSITION_COLUMNS
    ]
    return run.route(
        deduplicate_stream(
            validated.select(*CLICK_SCHEMA.names, "reason", *position_cols),
            [*CLICK_KEY, *MESSAGE_POSITION_COLUMNS],
        ),
        clicks=lambda batch: batch.filter(~is_rejected).select(*CLICK_SCHEMA.names),
        rejected=lambda batch: batch.filter(is_rejected).select(
            *MESSAGE_POSITION_COLUMNS, "reason"
        ),
    )


def parse_and_validate_clicks(messages: DataFrame) -> DataFrame:
    """Add the parsed click columns and `reason`, the first failed check (null if valid)."""
    checks = {
        STATUS_MALFORMED: F.col("status") == STATUS_OK,
        "incomplete_key": all_of(F.col(name).isNotNull() for name in CLICK_KEY),
        "not_positive": all_of(is_positive(F.col(name)) for name in POSITIVE_MEASURES),
        "bad_views": F.col("page_views") >= 0,
    }
    clicks = with_click_columns(decode_events(messages))
    return clicks.withColumn("reason", first_failed_check(checks))


def publish_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event stream as JSON messages keyed by user, and return them as strings."""
    run = StreamRun.in_workspace(spark, "producer")
    publish_events(stream_table(spark, data_dir, "click_events"), run)
    published = FolderTopic(spark, f"{run.output}/{DEFAULT_TOPIC}").read()
    payload = F.col("msg_value").cast("string")
    fields = F.from_json(
        payload, "event_id bigint, business_ts string, producer_ts string"
    )
    return published.select(
        F.lit(DEFAULT_TOPIC).alias("topic"),
        F.col("msg_key").cast("string"),
        payload,
        F.inline(F.array(fields)),
    )


def consume_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and return each message's partition, offset, status and parsed fields."""
    run = StreamRun.in_workspace(spark, "consumer")
    events, malformed = land_events(
        stream_table(spark, data_dir, "click_messages"), run
    )
    parsed_rows = events.select(
        *MESSAGE_POSITION_COLUMNS, F.lit(STATUS_OK).alias("status"), *EVENT_SCHEMA.names
    )
    malformed_rows = malformed.select(
        *MESSAGE_POSITION_COLUMNS, F.lit(STATUS_MALFORMED).alias("status")
    )
    return parsed_rows.unionByName(malformed_rows, allowMissingColumns=True)


def stream_clean_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the raw topic into a cleaned click table that the feature job can read."""
    run = StreamRun.in_workspace(spark, "live-clicks")
    return land_clean_clicks(stream_table(spark, data_dir, "click_messages"), run)[0]


def audit_messages(messages: DataFrame) -> DataFrame:
    """Report volume and malformed, bad-key and duplicate counts per partition of a stored topic."""
    metrics = {
        "n_messages": F.count("*"),
        "share": F.try_divide(F.count("*"), F.lit(messages.count())),
        "last_offset": F.max("msg_offset"),
        "n_malformed": F.count_if(F.col("status") == STATUS_MALFORMED),
        "n_keyless": F.count_if(F.col("msg_key").isNull()),
        "n_wrong_key": F.count_if(F.col("msg_key") != message_key(F.col("user_id"))),
        "n_resent": F.count("digest") - F.count_distinct("digest"),
    }
    # Compare values by SHA-256 digest to shuffle 32 bytes instead of the full payload.
    decoded = decode_events(messages).withColumn(
        "digest", F.unhex(F.sha2("msg_value", 256))
    )
    return decoded.groupBy("msg_partition").agg(*alias_columns(metrics))


def audit_message_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the event topic's partitions for skew, malformed messages, wrong keys and resends.

    A key is wrong if it differs from the message's user id, which would split that user's events
    across partitions. A resend is a byte-for-byte duplicate of another value in its partition.
    """
    return audit_messages(load_table(spark, data_dir, "click_messages"))
