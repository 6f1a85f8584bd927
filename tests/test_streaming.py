"""Streams give the batch result however their rows arrive, and wherever they are stopped."""

import json
import math
import os
import time
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from featurelab.models.scoring import load_model
from featurelab.operators.joins import BROADCAST_LIMIT_SETTING
from featurelab.plans.clicks.cleaning import load_cleaned_clicks
from featurelab.plans.clicks.sql import (
    CLEAN_CLICKS,
    FIT_CUTOFF,
    POSITIVE,
    UTC_HOUR,
    UTC_MONTH,
    UTC_WEEKDAY,
)
from featurelab.plans.training.spend import (
    fit_on_past_clicks,
    prepare_timestamped_clicks,
)
from featurelab.schemas import CLICK_SCHEMA, EVENT_SCHEMA, TABLE_SCHEMAS
from featurelab.sources.tables import (
    load_table,
    read_parquet,
    stream_parquet,
    stream_table,
)
from featurelab.streaming import (
    activity,
    delivery,
    enrichment,
    messages,
    serving,
    sql,
    training,
)
from featurelab.streaming.inference import (
    SCORING_INPUTS,
    score_click_stream,
    stream_score_clicks,
)
from featurelab.streaming.refresh import refresh_features
from featurelab.streaming.runner import StreamRun
from tests import brute_force
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    collect_records,
    run_sql,
    tuples,
    utc,
)


@dataclass(frozen=True)
class CrashingRun(StreamRun):
    """Dies when the first table has taken a batch, but before the stream records its progress."""

    def execute(self, stream, *sinks, cache=False):
        def crash_after(batch, label):
            sinks[0](batch, label)
            raise OSError("power cut")

        super().execute(stream, crash_after, cache=cache or len(sinks) > 1)


@pytest.fixture
def in_parts(spark, awkward, tmp_path, set_conf):
    """Feed a job a table in three batches, with a crash and a restart during the second.

    The last file is dated a year back, as one that a backfill moves in would be.
    """
    set_conf("spark.sql.shuffle.partitions", "2")

    def feed(table, job):
        def run(kind):
            stream = stream_parquet(spark, f"{tmp_path}/source", TABLE_SCHEMAS[table])
            return job(stream, kind(f"{tmp_path}/output", f"{tmp_path}/progress"))

        rows = awkward[table]
        append_parquet_file(tmp_path / "source", table, rows[0::3])
        run(StreamRun)
        append_parquet_file(tmp_path / "source", table, rows[1::3])
        with pytest.raises(StreamingQueryException, match="power cut"):
            run(CrashingRun)
        append_parquet_file(tmp_path / "backfill", table, rows[2::3])
        [old] = (tmp_path / "backfill").iterdir()
        os.utime(old, (time.time() - 365 * 86_400,) * 2)
        old.rename(tmp_path / "source" / old.name)
        return run(StreamRun)

    return feed


RESUMABLE_JOBS = [
    ("click_events", activity.land_distinct_events, sql.STREAM_DEDUPE_EVENTS),
    ("click_events", activity.track_users, sql.STREAM_USER_FEATURES),
    ("click_events", activity.track_categories, sql.STREAM_CATEGORY_WINDOWS),
    ("click_events", activity.track_devices, sql.STREAM_SLIDING_DEVICE_ACTIVITY),
    ("click_events", activity.track_sessions, sql.STREAM_USER_SESSIONS),
    ("click_events", delivery.route_late_events, sql.STREAM_LATE_EVENTS),
    ("click_messages", delivery.watch_bursts, sql.STREAM_BURST_MINUTES),
    ("run_scores", training.track_confusion, sql.STREAM_CONFUSION_COUNTS),
    ("flower_samples", training.track_spreads, sql.STREAM_SCALER_STATISTICS),
]


@pytest.mark.parametrize(
    ("table", "job", "statement"),
    RESUMABLE_JOBS,
    ids=[j.__name__ for _, j, _ in RESUMABLE_JOBS],
)
def test_a_resumed_stream_equals_the_batch_result(
    in_parts, awkward_dir, table, job, statement
):
    assert_same_rows(in_parts(table, job), run_sql(awkward_dir, statement))


def test_each_request_is_answered_once_and_rejects_have_a_reason(
    spark, in_parts, awkward_dir
):
    model = load_model(spark, awkward_dir)
    answers, rejected = in_parts(
        "scoring_requests", lambda s, r: serving.score_stream(s, model, r)
    )
    assert_same_rows(answers, run_sql(awkward_dir, sql.SCORE_REQUEST_STREAM))
    errors = f"SELECT request_id, received_ts, error AS reason FROM ({sql.VALIDATED})"
    assert_same_rows(
        rejected, run_sql(awkward_dir, f"{errors} WHERE error IS NOT NULL")
    )


def test_the_scoring_monitor_counts_late_repeats_once(spark, in_parts, awkward_dir):
    model = load_model(spark, awkward_dir)
    hours = in_parts(
        "scoring_requests", lambda s, run: serving.monitor_predictions(s, model, run)
    )
    assert_same_rows(hours, run_sql(awkward_dir, sql.STREAM_SCORING_MONITOR))


def test_enrichment_with_lookups_too_large_to_broadcast(
    spark, in_parts, awkward_dir, tmp_path, set_conf
):
    set_conf(BROADCAST_LIMIT_SETTING, "0")
    saved = f"{tmp_path}/features"
    enrichment.save_serving_features(load_cleaned_clicks(spark, awkward_dir), saved)
    enriched = in_parts(
        "click_events", lambda s, run: enrichment.enrich_events(s, saved, run)
    )
    assert_same_rows(enriched, run_sql(awkward_dir, sql.STREAM_ENRICH_EVENTS))

    n_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    events = stream_table(spark, awkward_dir, "click_events")
    run = StreamRun.in_workspace(spark, "counted")
    enrichment.enrich_events(events.mapInArrow(counted, events.schema), saved, run)
    assert n_read.value == load_table(spark, awkward_dir, "click_events").count()


def test_features_follow_the_topic_in_any_order(spark, in_parts, awkward_dir, tmp_path):
    click_log = load_table(spark, awkward_dir, "click_log")
    features = in_parts(
        "click_messages", lambda s, run: refresh_features(click_log, s, run)
    )
    assert_same_rows(features, run_sql(awkward_dir, sql.REFRESH_FEATURES_FROM_TOPIC))
    checked = messages.parse_and_validate_clicks(
        load_table(spark, awkward_dir, "click_messages")
    )
    rejected = spark.read.parquet(f"{tmp_path}/output/rejected").drop("batch")
    assert_same_rows(rejected, checked.select(rejected.columns).dropna())


def test_live_clicks_get_their_batch_scores(spark, in_parts, awkward_dir, tmp_path):
    folder = f"{tmp_path}/model"
    events = load_table(spark, awkward_dir, "click_events")
    with pytest.raises(FileNotFoundError):
        score_click_stream(events, folder, StreamRun.in_workspace(spark, "unused"))
    model = fit_on_past_clicks(
        prepare_timestamped_clicks(load_table(spark, awkward_dir, "click_log")), folder
    )
    scores, rejected = in_parts(
        "click_events", lambda s, run: score_click_stream(s, folder, run)
    )
    usable = events.filter(
        "click_duration BETWEEN 1e-300 AND 1e308 AND page_views >= 0"
    )
    assert_same_rows(
        scores, model.with_score(usable.select("event_id", *SCORING_INPUTS))
    )
    assert (
        scores.filter("score BETWEEN 0 AND 1").count() + rejected.count()
        == events.count()
    )
    assert tuples(rejected.select("reason").distinct()) == [
        ("bad_duration",),
        ("bad_views",),
    ]


def test_live_scores_rank_dear_products_first(spark, medium_dir):
    past = run_sql(
        medium_dir, f"FROM ({CLEAN_CLICKS}) WHERE click_ts < {FIT_CUTOFF}"
    ).to_pandas()
    products = (
        past.groupby("product_id")
        .purchase_amt.agg(["mean", "size"])
        .query("size >= 10")
    )
    scores = stream_score_clicks(spark, medium_dir).toArrow().to_pandas()
    known = scores.join(products, "product_id", "inner")
    is_dear = known["mean"] > past.purchase_amt.mean()
    assert brute_force.auc(known.score.to_numpy(), is_dear.to_numpy()) >= 0.85


def test_a_source_that_lacks_a_column_is_refused(spark, awkward_dir):
    with pytest.raises(ValueError, match="lacks the columns event_id"):
        stream_parquet(
            spark, f"{awkward_dir}/click_log.parquet", TABLE_SCHEMAS["click_events"]
        )


def test_every_landed_event_is_routed_by_its_delay(spark, awkward_dir):
    consumer, router = (
        StreamRun.in_workspace(spark, name) for name in ("consumer", "router")
    )
    events, _ = messages.land_events(
        stream_table(spark, awkward_dir, "click_messages"), consumer
    )
    landed = stream_parquet(
        spark, f"{consumer.output}/events", TABLE_SCHEMAS["click_events"]
    )
    delivery.route_late_events(landed, router)
    *timed, untimed = (
        spark.read.parquet(f"{router.output}/{name}").count()
        for name in ("on_time", "late", "untimed")
    )
    assert sum(timed) + untimed == events.count() and sum(timed) > untimed


def test_distinct_events_come_out_unchanged(spark, tmp_path):
    moment = utc("2025-02-01")
    rows = [{"event_id": 1, "purchase_amt": -0.0}]
    rows += [{"event_id": 2, "purchase_amt": amount} for amount in (0.0, -0.0)]
    rows += [
        {"event_id": 3, "business_ts": moment + timedelta(microseconds=n)}
        for n in (1, 2)
    ]
    stream = stream_parquet(
        spark, append_parquet_file(tmp_path, "click_events", rows), EVENT_SCHEMA
    )
    events = activity.land_distinct_events(
        stream, StreamRun.in_workspace(spark, "distinct")
    )
    ids, amounts = zip(*tuples(events.select("event_id", "purchase_amt")))
    assert ids == (1, 2, 3, 3) and math.copysign(1, amounts[0]) == -1


LIVE_TABLES = [
    (activity.stream_user_features, activity.read_users),
    (activity.stream_category_windows, activity.read_categories),
    (activity.stream_sliding_device_activity, activity.read_devices),
    (activity.stream_user_sessions, activity.read_sessions),
    (delivery.stream_burst_minutes, delivery.read_bursts),
    (training.stream_confusion_counts, training.read_confusion),
    (serving.stream_scoring_monitor, serving.read_answer_hours),
]


@pytest.mark.parametrize(("query", "read"), LIVE_TABLES)
def test_finished_figures_can_be_read_while_the_stream_runs(
    spark, awkward_dir, monkeypatch, set_conf, query, read
):
    set_conf("spark.sql.shuffle.partitions", "2")
    execute, seen = StreamRun.execute, []

    def execute_and_look(run, stream, *sinks):
        def look(batch, label):
            seen.append((len(spark.streams.active), read(spark, run.output).toArrow()))

        execute(run, stream, *sinks, look)

    monkeypatch.setattr(StreamRun, "execute", execute_and_look)
    query(spark, awkward_dir)
    [(n_running, figures)] = seen
    assert n_running == 1
    assert_same_rows(
        figures, run_sql(awkward_dir, getattr(sql, query.__name__.upper()))
    )


def test_each_message_lands_once_and_malformed_ones_keep_their_bytes(
    in_parts, awkward_dir
):
    events, malformed = in_parts("click_messages", messages.land_events)
    raw = "(SELECT *, broker_ts AS arrived_ts FROM click_messages)"
    decoded = (
        f"({sql.CONSUME_EVENT_STREAM}) JOIN {raw} USING (msg_partition, msg_offset)"
    )
    for table, status in ((events, "ok"), (malformed, "malformed")):
        statement = f"SELECT {', '.join(table.columns)} FROM {decoded} WHERE status = '{status}'"
        assert_same_rows(table, run_sql(awkward_dir, statement))


def test_cleaned_clicks_are_one_whole_message_per_key(
    spark, in_parts, awkward_dir, tmp_path
):
    _, rejected = in_parts("click_messages", messages.land_clean_clicks)
    decoded = f"""(
        SELECT *, business_ts AS click_ts, {POSITIVE} AND page_views >= 0
            AND user_id IS NOT NULL AND product_id IS NOT NULL AND click_ts IS NOT NULL AS accepted
        FROM ({sql.CONSUME_EVENT_STREAM})
    )"""
    fields = ", ".join([*CLICK_SCHEMA.names[:-3], UTC_HOUR, UTC_WEEKDAY, UTC_MONTH])
    accepted = set(
        tuples(run_sql(awkward_dir, f"SELECT {fields} FROM {decoded} WHERE accepted"))
    )
    in_one_batch = messages.stream_clean_clicks(spark, awkward_dir)
    for table in (
        read_parquet(spark, f"{tmp_path}/output/clicks", CLICK_SCHEMA),
        in_one_batch,
    ):
        clicks = tuples(table)
        assert set(clicks) <= accepted
        assert Counter(row[:3] for row in clicks) == Counter(
            {row[:3] for row in accepted}
        )
    others = (
        f"SELECT msg_partition, msg_offset FROM {decoded} WHERE accepted IS NOT TRUE"
    )
    assert_same_rows(rejected.dropna().drop("reason"), run_sql(awkward_dir, others))


def test_delay_quantiles_have_the_right_rank(spark, in_parts, awkward, awkward_dir):
    hours = defaultdict(list)
    for event in awkward["click_events"]:
        hour = event["arrived_ts"].replace(minute=0, second=0, microsecond=0)
        hours[hour].append((event["arrived_ts"] - event["producer_ts"]).total_seconds())
    in_one_batch = delivery.stream_delay_quantiles(spark, awkward_dir)
    for result in map(
        tuples, (in_parts("click_events", delivery.watch_delays), in_one_batch)
    ):
        assert [row[:2] for row in result] == [
            (hour, len(hours[hour])) for hour in sorted(hours)
        ]
        for hour, n_rows, *estimates in result:
            for level, estimate in zip((0.5, 0.95, 0.99), estimates):
                assert (
                    bisect_left(sorted(hours[hour]), estimate) / n_rows <= level + 0.001
                )
                assert (
                    bisect_right(sorted(hours[hour]), estimate) / n_rows
                    >= level - 0.001
                )


def test_a_resumed_producer_publishes_nothing_twice(spark, in_parts, awkward, tmp_path):
    events = awkward["click_events"]
    assert in_parts("click_events", messages.publish_events) == len(events[2::3])
    assert spark.read.parquet(f"{tmp_path}/output/ml_stream").count() == len(events)


def test_published_messages_are_strict_json_in_field_order(spark, awkward, awkward_dir):
    def on_the_wire(value):
        if isinstance(value, float) and not math.isfinite(value):
            return None
        return f"{value:%Y-%m-%d %H:%M:%S}" if hasattr(value, "year") else value

    published = Counter()
    for row in collect_records(messages.publish_event_stream(spark, awkward_dir)):
        message = json.loads(row.pop("msg_value"))
        key = None if message["user_id"] is None else str(message["user_id"])
        repeated = {
            name: message[name] for name in ("event_id", "business_ts", "producer_ts")
        }
        assert row == {"topic": "ml_stream", "msg_key": key, **repeated}
        published[tuple(message.items())] += 1
    assert published == Counter(
        tuple((name, on_the_wire(event[name])) for name in EVENT_SCHEMA.names)
        for event in awkward["click_events"]
    )


def test_an_empty_feed_publishes_nothing(spark, empty_dir):
    assert messages.publish_event_stream(spark, empty_dir).count() == 0


def test_a_late_event_joins_two_sessions(spark, tmp_path):
    def sessions_after(*minutes):
        valid = {
            "user_id": 1,
            "click_duration": 1.0,
            "page_views": 1,
            "purchase_amt": 1.0,
        }
        sent = [
            {**valid, "producer_ts": utc("2025-02-01") + timedelta(minutes=m)}
            for m in minutes
        ]
        source = append_parquet_file(tmp_path / "source", "click_events", sent)
        stream = stream_parquet(spark, source, TABLE_SCHEMAS["click_events"])
        run = StreamRun(f"{tmp_path}/output", f"{tmp_path}/progress")
        return [row[3] for row in tuples(activity.track_sessions(stream, run))]

    assert sessions_after(0, 60, 90.01) == [1, 1, 1]
    assert sessions_after(30) == [3, 1]


def test_with_an_interval_a_job_follows_its_source_until_stopped(spark, tmp_path):
    source = append_parquet_file(tmp_path / "source", "click_events", [{"event_id": 1}])
    stream = stream_parquet(spark, source, TABLE_SCHEMAS["click_events"])
    run = StreamRun(
        f"{tmp_path}/output", f"{tmp_path}/progress", interval="100 milliseconds"
    )
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(activity.land_distinct_events, stream, run)
        while not (spark.streams.active or job.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            append_parquet_file(
                tmp_path / "incoming",
                "click_events",
                [{"event_id": 1}, {"event_id": 2}],
            )
            next((tmp_path / "incoming").iterdir()).rename(f"{source}/later.parquet")
            # The first call may be answered by a listing from just before the file came.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert tuples(job.result().select("event_id")) == [(1,), (2,)]
