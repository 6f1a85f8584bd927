"""Stream health monitoring: message rate, late events and delivery delay."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.functions.times import DAY, HOUR, MINUTE, period_start, seconds_between
from featurelab.operators.summaries import AggregationSpec, count_where, max_of
from featurelab.operators.upserts import UpsertTable
from featurelab.sources.tables import stream_table
from featurelab.streaming.runner import StreamRun

LATENESS_THRESHOLD = 10 * MINUTE
# A minute is flagged as a burst if its rate reaches this multiple of the preceding hour's mean.
BURST_FACTOR = 5
DELAY_PERCENTILES = (50, 95, 99)

# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def watch_bursts(messages: DataFrame, run: StreamRun) -> DataFrame:
    """Upsert per-minute message counts into `minutes` and compare each with the preceding hour."""
    by_minute = messages.groupBy(
        period_start(F.col("broker_ts"), MINUTE).alias("minute_start")
    )
    run.upsert(
        by_minute.agg(F.count("*").alias("n_messages")), "minutes", ["minute_start"]
    )
    return read_bursts(messages.sparkSession, run.output)


def read_bursts(spark: SparkSession, output: str) -> DataFrame:
    """Read the per-minute counts written so far by `watch_bursts`, adding a rate and burst flag."""
    minute_counts = UpsertTable(
        spark, f"{output}/minutes", None, ["minute_start"]
    ).read()
    # Partition by day for parallelism, replicating each day's last hour into the next for lookback.
    start = F.unix_seconds("minute_start")
    source_day = F.floor(start / DAY)
    replicated = minute_counts.withColumn(
        "day", F.explode(F.sequence(source_day, F.floor((start + HOUR) / DAY)))
    )
    prior_hour_window = Window.partitionBy("day").orderBy(start).rangeBetween(-HOUR, -1)
    n_messages = F.col("n_messages")
    n_prior = F.col("n_prior_hour")
    is_burst = (n_prior > 0) & (n_messages * (HOUR // MINUTE) >= BURST_FACTOR * n_prior)
    return (
        replicated.withColumn("per_second", n_messages / MINUTE)
        .withColumn(
            "n_prior_hour", F.zeroifnull(F.sum(n_messages).over(prior_hour_window))
        )
        .filter(F.col("day") == source_day)
        .withColumn("is_burst", is_burst)
        .drop("day")
    )


def route_late_events(
    events: DataFrame, run: StreamRun, threshold_seconds: int = LATENESS_THRESHOLD
) -> DataFrame:
    """Route events to `on_time` or `late` by delay, and count both per hour of producer time.

    Events missing the producer or arrival timestamp have a null delay and go to `untimed`.
    """
    delay = _delay_seconds()
    is_late = delay > threshold_seconds
    measures = {
        "n_on_time": count_where(~is_late),
        "n_late": count_where(is_late),
        "n_early": count_where(delay < 0),
        "max_delay_seconds": max_of(delay),
    }
    hourly_spec = AggregationSpec(["hour_start"], measures)
    hour_start = period_start(F.col("producer_ts"), HOUR)
    *_, batch_counts = run.route(
        events,
        on_time=lambda batch: batch.filter(~is_late),
        late=lambda batch: batch.filter(is_late),
        untimed=lambda batch: batch.filter(delay.isNull()),
        batch_counts=lambda batch: hourly_spec.of(
            batch.withColumn("hour_start", hour_start)
        ),
    )
    return hourly_spec.merge(batch_counts)


def watch_delays(events: DataFrame, run: StreamRun) -> DataFrame:
    """Upsert approximate median and tail delay percentiles per arrival hour into `delays`."""
    probabilities = [percent / 100 for percent in DELAY_PERCENTILES]
    quantiles = F.percentile_approx(_delay_seconds(), probabilities, _QUANTILE_ACCURACY)
    hourly_delays = events.groupBy(
        period_start(F.col("arrived_ts"), HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("n_rows"),
        *[
            quantiles[i].alias(f"p{percent}_seconds")
            for i, percent in enumerate(DELAY_PERCENTILES)
        ],
    )
    return run.upsert(hourly_delays, "delays", ["hour_start"])


def _delay_seconds() -> Column:
    return seconds_between(F.col("producer_ts"), F.col("arrived_ts"))


def stream_burst_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topic's per-minute message rate and flag bursts against the preceding hour."""
    run = StreamRun.in_workspace(spark, "bursts")
    return watch_bursts(stream_table(spark, data_dir, "click_messages"), run)


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route events more than 10 minutes late to a side table and count them by hour."""
    run = StreamRun.in_workspace(spark, "late-events")
    return route_late_events(stream_table(spark, data_dir, "click_events"), run)


def stream_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly median and tail delivery delay of the click event stream."""
    run = StreamRun.in_workspace(spark, "delays")
    return watch_delays(stream_table(spark, data_dir, "click_events"), run)
