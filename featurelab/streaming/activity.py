"""Streaming event features aggregated by user, time window and session."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.functions.times import MINUTE, period_start, seconds_between
from featurelab.operators.cleaning import keep_valid_measures
from featurelab.operators.summaries import (
    Measure,
    AggregationSpec,
    count_of,
    max_of,
    min_of,
    sum_of,
)
from featurelab.operators.upserts import UpsertTable, AggregateTable
from featurelab.schemas import CLICK_CATEGORIES, EVENT_SCHEMA
from featurelab.sources.tables import stream_table
from featurelab.streaming.arrivals import deduplicate_valid_events, deduplicate_stream
from featurelab.streaming.runner import StreamRun

CATEGORY_WINDOW_DURATION = 10 * MINUTE
SESSION_GAP = 30 * MINUTE

_DEVICE_KEYS = ("window_start", *CLICK_CATEGORIES)


def land_distinct_events(events: DataFrame, run: StreamRun) -> DataFrame:
    """Append deduplicated events to the `events` table, keeping distinct events that share an ID."""
    return run.route(
        deduplicate_stream(events.select(*EVENT_SCHEMA.names)),
        events=lambda batch: batch,
    )[0]


def track_users(events: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain per-user activity and spend aggregates in the `users` table."""
    run.accumulate(deduplicate_valid_events(events), "users", _user_agg_spec())
    return read_users(events.sparkSession, run.output)


def read_users(spark: SparkSession, output: str) -> DataFrame:
    """Read the user features written so far by `track_users`."""
    user_aggregates = AggregateTable(spark, f"{output}/users", _user_agg_spec()).read()
    return user_aggregates.select(
        "user_id",
        F.col("total_views").alias("user_total_views"),
        _mean_spend().alias("user_avg_purchase"),
        "user_click_count",
        "last_producer_ts",
    )


def track_categories(
    events: DataFrame, run: StreamRun, period: int = CATEGORY_WINDOW_DURATION
) -> DataFrame:
    """Aggregate category activity into `categories` over tumbling windows of `period` seconds."""
    window_start = period_start(F.col("producer_ts"), period)
    windowed_events = deduplicate_valid_events(events).withColumn(
        "window_start", window_start
    )
    run.accumulate(windowed_events, "categories", _category_agg_spec())
    return read_categories(events.sparkSession, run.output)


def read_categories(spark: SparkSession, output: str) -> DataFrame:
    """Read the windowed aggregates written so far by `track_categories`."""
    category_aggregates = AggregateTable(
        spark, f"{output}/categories", _category_agg_spec()
    ).read()
    return category_aggregates.withColumn("avg_purchase", _mean_spend()).drop("spend")


def track_devices(events: DataFrame, run: StreamRun) -> DataFrame:
    """Upsert activity by device and category into `devices` (1-hour window, 15-minute slide)."""
    grouped = keep_valid_measures(events).groupBy(
        F.window("producer_ts", "60 minutes", "15 minutes"), *CLICK_CATEGORIES
    )
    metrics = grouped.agg(
        F.count("*").alias("n_rows"), F.avg("click_duration").alias("avg_duration")
    )
    activity = metrics.select(
        F.col("window.start").alias("window_start"), *metrics.columns[1:]
    )
    return run.upsert(activity, "devices", _DEVICE_KEYS)


def read_devices(spark: SparkSession, output: str) -> DataFrame:
    """Read the sliding-window aggregates written so far by `track_devices`."""
    return UpsertTable(spark, f"{output}/devices", None, _DEVICE_KEYS).read()


def track_sessions(
    events: DataFrame, run: StreamRun, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Sessionize events by user, ending a session after more than `gap_seconds` of inactivity.

    `session_spans` holds one row per user and time bucket of `gap_seconds`, which is too short to
    contain two sessions. Adjacent spans are merged on read. A late event therefore updates one span
    and may merge two sessions, and even the most active user has only one row per bucket to sort.
    """
    user_events = deduplicate_valid_events(events.filter(F.col("user_id").isNotNull()))
    bucketed_events = user_events.withColumn(
        "period", period_start(F.col("producer_ts"), gap_seconds)
    )
    run.accumulate(bucketed_events, "session_spans", _session_span_agg_spec())
    return read_sessions(events.sparkSession, run.output, gap_seconds)


def read_sessions(
    spark: SparkSession, output: str, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Read the sessions so far. `gap_seconds` must be at least the gap used by `track_sessions`."""
    spans = AggregateTable(
        spark, f"{output}/session_spans", _session_span_agg_spec()
    ).read()
    user_window = Window.partitionBy("user_id").orderBy("period")
    idle_seconds = seconds_between(
        F.lag("session_end").over(user_window), F.col("session_start")
    )
    flagged_spans = spans.withColumn("follows_gap", idle_seconds > gap_seconds)
    sessionized = flagged_spans.withColumn(
        "session", F.count_if("follows_gap").over(user_window)
    )
    sessions = AggregationSpec(
        ["user_id", "session"], _session_span_agg_spec().measures
    ).merge(sessionized)
    return sessions.withColumn("avg_purchase", _mean_spend()).drop("session", "spend")


def _user_agg_spec() -> AggregationSpec:
    user_measures = {
        "user_click_count": count_of("business_ts"),
        "last_producer_ts": max_of("producer_ts"),
    }
    return AggregationSpec(["user_id"], {**_activity_measures(), **user_measures})


def _category_agg_spec() -> AggregationSpec:
    return AggregationSpec(["window_start", "product_category"], _activity_measures())


def _session_span_agg_spec() -> AggregationSpec:
    bounds = {
        "session_start": min_of("producer_ts"),
        "session_end": max_of("producer_ts"),
    }
    return AggregationSpec(["period", "user_id"], {**bounds, **_activity_measures()})


def _activity_measures() -> dict[str, Measure]:
    return {
        "n_events": count_of(),
        "total_views": sum_of("page_views"),
        "spend": sum_of("purchase_amt"),
    }


def _mean_spend() -> Column:
    return F.col("spend") / F.col("n_events")


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the click event stream."""
    run = StreamRun.in_workspace(spark, "distinct-events")
    return land_distinct_events(stream_table(spark, data_dir, "click_events"), run)


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user activity and spend features from the click event stream."""
    run = StreamRun.in_workspace(spark, "live-users")
    return track_users(stream_table(spark, data_dir, "click_events"), run)


def stream_category_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event count, views and mean spend per category over 10-minute tumbling windows."""
    run = StreamRun.in_workspace(spark, "live-categories")
    return track_categories(stream_table(spark, data_dir, "click_events"), run)


def stream_sliding_device_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity by device and category over 1-hour windows sliding every 15 minutes."""
    run = StreamRun.in_workspace(spark, "live-devices")
    return track_devices(stream_table(spark, data_dir, "click_events"), run)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user sessions separated by more than 30 minutes of inactivity."""
    run = StreamRun.in_workspace(spark, "live-sessions")
    return track_sessions(stream_table(spark, data_dir, "click_events"), run)
