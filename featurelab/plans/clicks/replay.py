"""Backfill the event topic from the click history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.times import DAY, format_event_time
from featurelab.operators.messages import encode_events
from featurelab.plans.clicks.cleaning import load_cleaned_clicks
from featurelab.schemas import CLICK_CATEGORIES, CLICK_KEY, CLICK_MEASURES
from featurelab.sources.topics import DEFAULT_TOPIC, FolderTopic, Topic
from featurelab.sources.workspace import new_scratch_path

# 52 weeks, so that every click keeps its weekday.
DEFAULT_SHIFT_DAYS = 364
# Exclusive upper bound for event IDs, which are always positive.
EVENT_ID_LIMIT = 10**12


def replay_clicks(
    clicks: DataFrame,
    topic: Topic,
    replay_name: str,
    shift_days: int = DEFAULT_SHIFT_DAYS,
) -> bool:
    """Publish one message per cleaned click, with its event time shifted by `shift_days`.

    The event ID is a hash of the click key, so it is stable across runs. Return False if
    `replay_name` has already been published to the topic.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each key column.
    key_hash = F.xxhash64(*CLICK_KEY, *[F.isnull(column) for column in CLICK_KEY])
    events = clicks.withColumns(
        {
            "event_id": F.pmod(key_hash, F.lit(EVENT_ID_LIMIT - 1)) + 1,
            "business_ts": F.timestamp_seconds(
                F.unix_seconds("click_ts") + shift_days * DAY
            ),
            "producer_ts": F.current_timestamp(),
        }
    )
    return topic.publish(
        encode_events(events).select(*CLICK_KEY, "msg_key", "msg_value"), replay_name
    )


def replay_clicks_as_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the cleaned click log shifted forward 52 weeks and return the published messages."""
    clicks = load_cleaned_clicks(
        spark, data_dir, [*CLICK_KEY, *CLICK_MEASURES, *CLICK_CATEGORIES]
    )
    topic = FolderTopic(spark, f"{new_scratch_path(spark, 'replay')}/{DEFAULT_TOPIC}")
    replay_clicks(clicks, topic, "click_log")
    return spark.read.parquet(topic.path).select(
        *CLICK_KEY,
        F.col("msg_key").cast("string"),
        format_event_time(F.col("click_ts"), DEFAULT_SHIFT_DAYS).alias("business_ts"),
        F.col("msg_value").cast("string"),
    )
