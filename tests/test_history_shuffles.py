"""Tests that building features does not shuffle the click history unnecessarily."""

from pyspark.sql import DataFrameWriter

from featurelab.operators.joins import BROADCAST_LIMIT_SETTING
from featurelab.operators.skew import MIN_CHUNK_ROWS_CONF
from featurelab.operators.upserts import UpsertTable
from featurelab.sources.workspace import stage
from featurelab.streaming import sql
from featurelab.streaming.refresh import refresh_features_from_topic
from tests.support import assert_same_rows, physical_plan, run_sql


def test_refresh_avoids_joining_click_history(
    spark, awkward_dir, set_conf, monkeypatch
):
    set_conf(BROADCAST_LIMIT_SETTING, "0")
    set_conf(MIN_CHUNK_ROWS_CONF, str(10**9))
    original_write = DataFrameWriter.parquet
    plans = []

    def spy_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    features_df = refresh_features_from_topic(spark, awkward_dir)
    initial_load_plan, merge_plan, *_ = plans
    assert initial_load_plan.count("Exchange") == 1
    assert "IsNotNull(broker_ts)" in merge_plan
    assert not any("LeftAnti" in plan for plan in plans)
    assert_same_rows(features_df, run_sql(awkward_dir, sql.REFRESH_FEATURES_FROM_TOPIC))


def test_initial_load_deduplicates_hot_key(spark, tmp_path):
    duplicates_df = spark.range(9_000).selectExpr(
        "timestamp_seconds(greatest(id, 8990) * 40000) AS at"
    )
    table = UpsertTable(
        spark, str(tmp_path), duplicates_df.schema, ["at"], time_key="at"
    )
    raw_df = stage(duplicates_df)
    assert [table.load(raw_df, lambda df: df.distinct(), "log") for _ in range(2)] == [
        True,
        False,
    ]
    assert_same_rows(table.read(), raw_df.distinct())
