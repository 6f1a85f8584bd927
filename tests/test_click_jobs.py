"""Tests for click job outputs and for click queries with no single exact expected result."""

import json
import logging
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from featurelab.operators.cleaning import clean
from featurelab.operators.skew import MIN_CHUNK_ROWS_CONF
from featurelab.plans.clicks import sql
from featurelab.plans.clicks.cleaning import load_cleaned_clicks
from featurelab.plans.clicks.encoders import (
    ENCODED_COLUMNS,
    ClickEncoder,
    CategoryIndexStore,
)
from featurelab.plans.clicks.features import build_features, run_feature_job
from featurelab.plans.clicks.generation import generate_clicks, generate_skewed_clicks
from featurelab.plans.clicks.layout import (
    partition_clicks_by_user,
    rebalance_clicks,
    write_by_user,
    write_evenly,
    write_train_and_test,
)
from featurelab.plans.clicks.profiles import (
    approx_hot_keys,
    approx_measure_quantiles,
    approx_reach,
    preview_clicks,
)
from featurelab.plans.clicks.replay import replay_clicks, replay_clicks_as_messages
from featurelab.plans.clicks.updates import ClickStore, UserFeatureStore
from featurelab.schemas import CLICK_SCHEMA, CLICK_KEY, CLICK_MEASURES, EVENT_SCHEMA
from featurelab.sources.synthetic import CATEGORIES, DEVICES, synthetic_clicks
from featurelab.sources.tables import load_table, create_small_dataframe
from featurelab.sources.topics import FolderTopic
from featurelab.sources.workspace import stage
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    make_df,
    physical_plan,
    collect_records,
    run_sql,
    tuples,
    utc,
    write_tables,
)


def make_click(
    user_id, product_id, day, duration, views, amount, device="pc", category="home"
):
    values = (user_id, product_id, utc(day), duration, views, amount, device, category)
    return {**dict(zip(CLICK_SCHEMA.names, values)), "click_month": utc(day).month}


EXAMPLE_CLICKS = [
    make_click(1, 10, "2024-01-07", 1.0, 0, 2.0),
    make_click(1, 10, "2024-01-07", 1.0, 0, 2.0),
    make_click(1, 20, "2024-02-01", 3.0, 4, 10.0, "mobile", "food"),
    make_click(2, 10, "2024-01-08", 5.0, 2, 6.0),
    make_click(2, 10, "2025-01-08", 5.0, 2, 6.0),
    make_click(3, 30, "2024-03-01", 0.0, 1, 5.0),
    make_click(3, 30, "2024-03-02", 2.0, -1, 5.0),
    make_click(3, 30, "2024-03-03", 2.0, 1, None),
]
EXPECTED_FEATURES = [
    (1, 10, 1, 1, 0.0, 0.0, 0.0, 4, 6.0, 2, 0, 2.0, 14 / 3, 3, 3, 3, 0.0, 2.0),
    (1, 20, 0, 0, 0.5, 1.0, 1.0, 4, 6.0, 2, 4, 10.0, 10.0, 1, 1, 1, 12.0, 2.0),
    (2, 10, 1, 1, 1.0, 0.5, 0.5, 4, 6.0, 2, 4, 6.0, 14 / 3, 3, 3, 3, 10.0, 2.0),
]


def test_feature_job_matches_expected_output_across_reruns(spark, tmp_path):
    source = append_parquet_file(tmp_path / "clicks", "click_log", EXAMPLE_CLICKS)
    output_path = tmp_path / "features"
    metrics_path = tmp_path / "metrics.json"
    for n_partitions in (8, 3):
        features_df, _ = run_feature_job(
            spark, source, str(output_path), str(metrics_path), n_partitions
        )
        assert tuples(features_df) == EXPECTED_FEATURES

    report = json.loads(metrics_path.read_text())
    counts = [
        report[name]
        for name in ("kept_rows", "removed_rows", "removed_pct", "output_rows")
    ]
    assert counts == [4, 4, 50.0, 3]
    assert report["runtime_seconds"] > 0 and report["rows_per_second"] > 0
    user_partitions = tuples(
        spark.read.parquet(str(output_path))
        .select("user_id", "partition_no")
        .distinct()
    )
    assert [user for user, _ in user_partitions] == [1, 2] and all(
        partition < 3 for _, partition in user_partitions
    )


def test_feature_job_when_cleaning_removes_all_rows(spark, tmp_path):
    source = append_parquet_file(tmp_path / "clicks", "click_log", EXAMPLE_CLICKS[5:])
    features_df, report = run_feature_job(
        spark, source, f"{tmp_path}/out", f"{tmp_path}/metrics.json"
    )
    assert (features_df.count(), report.removed_pct) == (0, 100.0)


def test_final_distinct_reuses_user_id_shuffle(spark, sample_dir, set_conf):
    set_conf(MIN_CHUNK_ROWS_CONF, str(10**9))
    plan = physical_plan(
        build_features(load_table(spark, sample_dir, "click_log")).rows
    )
    assert plan.count("Exchange hashpartitioning(user_id") == 1
    assert "SinglePartition" not in plan and "Python" not in plan


def test_clean_drops_key_when_deduplicated_row_has_invalid_views(spark):
    rows = [
        make_click(1, 1, "2024-01-01", 1.0, -1, 1.0),
        make_click(1, 1, "2024-01-01", 2.0, 5, 1.0),
    ]
    rows += [
        make_click(2, 1, "2024-01-01", 1.0, None, 1.0),
        make_click(2, 1, "2024-01-01", 1.0, 5, 1.0),
    ]
    cleaned_df = clean(create_small_dataframe(spark, rows, CLICK_SCHEMA))
    assert tuples(cleaned_df.select("user_id", "page_views")) == [(2, 5)]


def test_saved_encoder_does_not_clip_values_or_index_unseen_categories(spark, tmp_path):
    train_rows = [
        make_click(1, 1, "2024-01-01", 1.0, 3, 2.0),
        make_click(1, 2, "2024-01-01", 3.0, 3, 4.0, None),
    ]
    ClickEncoder.fit(
        create_small_dataframe(spark, train_rows, CLICK_SCHEMA), str(tmp_path)
    )
    unseen_df = create_small_dataframe(
        spark,
        [make_click(1, 1, "2025-01-01", 7.0, 9, 1.0, None, "garden")],
        CLICK_SCHEMA,
    )
    encoded_df = ClickEncoder.load(spark, str(tmp_path)).transform(unseen_df)
    assert tuples(encoded_df.select(*ENCODED_COLUMNS)) == [(0, None, 3.0, 0.0, -0.5)]


def test_extending_category_index_preserves_existing_codes(spark, tmp_path):
    store = CategoryIndexStore(spark, str(tmp_path), ["id"])
    store.extend(make_df(spark, "id bigint", [(10,), (9,)]), "first")
    for batch_id in ("second", "third"):
        store.extend(make_df(spark, "id bigint", [(10,), (1,), (None,)]), batch_id)
        codes = dict(tuples(store.read().select("code", "value_text")))
        assert codes == {0: "9", 1: "10", 2: None, 3: "1"} and store.read().count() == 4


def test_merging_events_is_idempotent(spark, awkward_dir, tmp_path):
    store = ClickStore(spark, str(tmp_path))
    for batch_id in ("events", "events-again"):
        store.start_from(load_cleaned_clicks(spark, awkward_dir))
        store.merge(load_table(spark, awkward_dir, "click_events"), batch_id)
    expected = run_sql(awkward_dir, sql.MERGE_EVENTS_INTO_CLICKS).select(
        CLICK_SCHEMA.names
    )
    assert_same_rows(store.read().select(CLICK_SCHEMA.names), expected)


def test_feature_store_handles_out_of_order_and_duplicate_batches(
    spark, awkward_dir, tmp_path
):
    clicks = load_table(spark, awkward_dir, "click_log")
    click_ts = F.col("click_ts")
    period = (
        F.when(click_ts < utc("2024-07-01"), 1)
        .when(click_ts < utc("2025-01-01"), 2)
        .otherwise(3)
    )
    applied = [
        UserFeatureStore(spark, str(tmp_path)).apply(
            clicks.filter(period == batch_id), str(batch_id)
        )
        for batch_id in (3, 1, 3, 2)
    ]
    assert applied == [True, True, False, True]
    expected = run_sql(awkward_dir, sql.INCREMENTAL_USER_FEATURES)
    assert_same_rows(UserFeatureStore(spark, str(tmp_path)).read(), expected)


@pytest.mark.parametrize("write", [write_by_user, write_evenly, write_train_and_test])
def test_rewriting_preserves_all_rows(spark, awkward_dir, tmp_path, write):
    clicks = load_table(spark, awkward_dir, "click_log")
    assert_same_rows(write(clicks, str(tmp_path)).select(CLICK_SCHEMA.names), clicks)


def test_output_file_count_is_bounded_with_many_input_files(spark, tmp_path, set_conf):
    skewed_user_id = F.when(F.col("product_id") % 3 > 0, F.col("user_id")).otherwise(7)
    synthetic_clicks(spark, 48_000, 64).withColumn(
        "user_id", skewed_user_id
    ).write.parquet(f"{tmp_path}/in")
    set_conf("spark.sql.files.maxPartitionBytes", "1m")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "640k")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    clicks = spark.read.parquet(f"{tmp_path}/in")
    assert 64 <= len(write_evenly(clicks, f"{tmp_path}/even").inputFiles()) < 64 + 8
    write_by_user(clicks, f"{tmp_path}/by-user")
    users_per_file = [
        pq.read_table(p)["user_id"].to_pylist()
        for p in tmp_path.glob("by-user/*/part-*")
    ]
    assert len(users_per_file) <= 16 and all(
        ids == sorted(ids) for ids in users_per_file
    )
    assert sum(7 in ids for ids in users_per_file) > 1


@pytest.mark.parametrize("query", [generate_clicks, preview_clicks])
def test_logs_row_count_and_schema(spark, awkward, awkward_dir, caplog, query):
    with caplog.at_level(logging.INFO, "featurelab"):
        query(spark, awkward_dir)
    assert f"{len(awkward['click_log'])} rows" in caplog.text
    assert all(f"{name}: " in caplog.text for name in CLICK_SCHEMA.names)


def test_each_user_maps_to_one_partition_regardless_of_row_order(
    spark, awkward, awkward_dir, tmp_path
):
    result = collect_records(partition_clicks_by_user(spark, awkward_dir))
    user_counts = Counter(row["user_id"] for row in awkward["click_log"])
    assert (
        len(result) == len(user_counts)
        and {r["user_id"]: r["n_rows"] for r in result} == user_counts
    )
    assert {row["partition_no"] for row in result} == set(range(8))
    reordered_dir = write_tables(tmp_path, click_log=awkward["click_log"][::-1])
    assert_same_rows(partition_clicks_by_user(spark, reordered_dir), result)


@pytest.mark.parametrize("file_sizes", [[3], [4_000, 1, 2, 700]])
def test_rebalancing_evenly_distributes_duplicates_from_skewed_files(
    spark, tmp_path, file_sizes
):
    for size in file_sizes:
        append_parquet_file(
            tmp_path / "click_log.parquet", "click_log", [EXAMPLE_CLICKS[3]] * size
        )
    total = sum(file_sizes)
    partition_ids, sizes, total_rows, total_views = zip(
        *tuples(rebalance_clicks(spark, str(tmp_path)))
    )
    assert partition_ids == tuple(range(8))
    assert sum(sizes) == total and max(sizes) - min(sizes) <= 1
    assert (set(total_rows), set(total_views)) == ({total}, {2 * total})


def test_rebalancing_stays_even_when_parallelism_drops(
    spark, tmp_path, monkeypatch, set_conf
):
    def stage_and_reduce_parallelism(df):
        staged_df = stage(df)
        set_conf("spark.sql.leafNodeDefaultParallelism", "2")
        return staged_df

    for _ in range(8):
        append_parquet_file(
            tmp_path / "click_log.parquet", "click_log", [EXAMPLE_CLICKS[3]] * 5
        )
    set_conf("spark.sql.leafNodeDefaultParallelism", "8")
    monkeypatch.setattr(
        "featurelab.operators.partitioning.stage", stage_and_reduce_parallelism
    )
    assert [
        row["n_rows"] for row in collect_records(rebalance_clicks(spark, str(tmp_path)))
    ] == [5] * 8


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_generated_clicks_match_expected_distributions(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = generate_clicks(spark, data_dir).toArrow()
    clicks = table.to_pandas()
    n = load_table(spark, data_dir, "click_log").count()
    assert table.column_names == CLICK_SCHEMA.names and len(clicks.dropna()) == n

    # Each column's expected CDF, which is uniform on [0, 1] at the values the column can take.
    expected_cdfs = [
        clicks.user_id / 99_999,
        clicks.product_id / 999_999,
        (clicks.page_views + 1) / 15,
        (clicks.click_ts - utc("2024-01-01")) / timedelta(days=365),
        np.log(clicks.click_duration + 1.005) / 2.3,
        np.log(clicks.purchase_amt - 0.995) / 2,
        (clicks.device_type.map(DEVICES.index) + 1) / 4,
        (clicks.product_category.map(CATEGORIES.index) + 1) / 5,
    ]
    for cdf in expected_cdfs:
        assert cdf.min() >= 0 and cdf.max() < 1.001
        assert (cdf.rank(method="max") / n - cdf).abs().max() < 3 / math.sqrt(n)
    assert np.abs(
        np.corrcoef(expected_cdfs) - np.eye(len(expected_cdfs))
    ).max() < 5 / math.sqrt(n)
    click_dt = clicks.click_ts.dt
    assert (clicks.click_hour == click_dt.hour).all() and (
        clicks.click_month == click_dt.month
    ).all()
    assert (clicks.click_weekday == (click_dt.dayofweek + 1) % 7 + 1).all()


def test_generated_rows_depend_on_seed_not_partition_count(spark):
    rows = tuples(synthetic_clicks(spark, 500, 1))
    assert tuples(synthetic_clicks(spark, 500, 7)) == rows
    assert tuples(synthetic_clicks(spark, 500, 1, seed=43)) != rows


def test_skew_ratio_sets_share_of_first_category(spark, awkward, awkward_dir):
    result = collect_records(generate_skewed_clicks(spark, awkward_dir))
    n = len(awkward["click_log"])
    assert sum(row["n_rows"] for row in result) == n and len(result) == 5
    for row in result:
        p = 0.9 if row["product_category"] == "electronics" else 0.025
        assert row["total_rows"] == n and abs(row["share"] - p) < 5 * math.sqrt(
            p * (1 - p) / n
        )
    categories_df = (
        synthetic_clicks(spark, 200, 2, skew_ratio=1)
        .select("product_category")
        .distinct()
    )
    assert tuples(categories_df) == [("electronics",)]


@pytest.mark.parametrize(
    "arguments", [(-1, 1, 0), (1, 0, 0), (1, 1, -0.1), (1, 1, 1.1)]
)
def test_generator_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        synthetic_clicks(spark, *arguments)


def test_replay_emits_one_message_per_click_shifted_by_52_weeks(spark, awkward_dir):
    def get_key(row):
        return tuple(row[name] for name in CLICK_KEY)

    clicks_by_key = {
        get_key(row): row
        for row in collect_records(run_sql(awkward_dir, sql.CLEAN_CLICKS))
    }
    replayed = collect_records(replay_clicks_as_messages(spark, awkward_dir))
    assert Counter(map(get_key, replayed)) == Counter(clicks_by_key.keys())
    event_ids = set()
    for row in replayed:
        original, message = clicks_by_key[get_key(row)], json.loads(row["msg_value"])
        shifted_ts = (
            row["click_ts"]
            and f"{row['click_ts'] + timedelta(days=364):%Y-%m-%d %H:%M:%S}"
        )
        assert list(message) == EVENT_SCHEMA.names and utc(message["producer_ts"])
        assert message["business_ts"] == row["business_ts"] == shifted_ts
        assert all(
            message[name] == original[name] for name in message.keys() & original.keys()
        )
        assert row["msg_key"] == (
            None if row["user_id"] is None else str(row["user_id"])
        )
        event_ids.add(message["event_id"])
    assert (
        len(event_ids) == len(clicks_by_key)
        and 0 < min(event_ids)
        and max(event_ids) < 10**12
    )


def test_replay_is_idempotent(spark, tmp_path):
    clicks = create_small_dataframe(spark, EXAMPLE_CLICKS[1:5], CLICK_SCHEMA)
    topic = FolderTopic(spark, str(tmp_path))
    assert [replay_clicks(clicks, topic, "backfill") for _ in range(2)] == [True, False]
    assert topic.read().count() == 4


@pytest.fixture(params=["awkward_dir", "medium_dir", "empty_dir"])
def any_clicks(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, collect_records(run_sql(data_dir, "FROM click_log"))


def test_approx_reach_is_within_tolerance(spark, any_clicks):
    data_dir, clicks = any_clicks
    groups = defaultdict(list)
    for row in clicks:
        groups[row["product_category"], False, row["click_month"]].append(row)
        groups[row["product_category"], True, None].append(row)
    result = tuples(approx_reach(spark, data_dir))
    assert Counter(row[:3] for row in result) == Counter(groups.keys())
    for *group_key, n_rows, n_users, n_products in result:
        group_rows = groups[tuple(group_key)]
        assert n_rows == len(group_rows)
        for estimate, name in ((n_users, "user_id"), (n_products, "product_id")):
            exact = len({row[name] for row in group_rows} - {None})
            assert abs(estimate - exact) <= 0.03 * exact


def test_hot_keys_are_exactly_those_meeting_frequency_threshold(spark, any_clicks):
    data_dir, clicks = any_clicks
    expected = [
        (name, value, count, len(clicks))
        for name in ("product_id", "user_id")
        for value, count in Counter(row[name] for row in clicks).items()
        if value is not None and 200 * count >= len(clicks)
    ]
    assert tuples(approx_hot_keys(spark, data_dir)) == sorted(expected)


def test_detects_hot_key_at_threshold_followed_by_many_distinct_keys(spark, tmp_path):
    user_ids = [7] * 100 + list(range(100, 20_000))
    for start in range(0, 20_000, 5_000):
        rows = [{"user_id": user_id} for user_id in user_ids[start : start + 5_000]]
        append_parquet_file(tmp_path / "click_log.parquet", "click_log", rows)
    assert tuples(approx_hot_keys(spark, str(tmp_path))) == [
        ("user_id", 7, 100, 20_000)
    ]


def test_approx_quantiles_are_within_rank_error(spark, any_clicks):
    data_dir, _ = any_clicks
    valid_rows = collect_records(
        run_sql(data_dir, f"FROM click_log WHERE {sql.POSITIVE} AND page_views >= 0")
    )
    values_by_group = defaultdict(list)
    for row in valid_rows:
        for name in CLICK_MEASURES:
            values_by_group[row["product_category"], name].append(row[name])
    result = tuples(approx_measure_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in result) == dict.fromkeys(values_by_group, 5)
    for category, name, percentile, n_rows, estimate in result:
        values = sorted(values_by_group[category, name])
        assert n_rows == len(values)
        assert bisect_left(values, estimate) / n_rows <= percentile / 100 + 0.001
        assert bisect_right(values, estimate) / n_rows >= percentile / 100 - 0.001
