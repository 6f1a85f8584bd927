"""Test that the task count scales with the click table while rows per task stay bounded."""

import pytest
from pyspark.sql import functions as F

from featurelab.plans.clicks.features import run_feature_job
from featurelab.schemas import CLICK_SCHEMA
from featurelab.session import SHUFFLE_PARTITIONS_CONF, TASK_ROWS_CONF, task_sizing_for
from featurelab.sources.tables import load_table, stream_table, table_path
from featurelab.streaming import sql
from featurelab.streaming.refresh import refresh_features
from featurelab.streaming.runner import StreamRun
from tests.support import assert_same_rows, collect_records, run_sql, write_tables

N_CLICKS = 4_000
TASK_ROWS = 250
MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(autouse=True)
def few_partitions(set_conf):
    """Set too few shuffle partitions and disable coalescing, which small tables would trigger."""
    set_conf(SHUFFLE_PARTITIONS_CONF, "2")
    set_conf(TASK_ROWS_CONF, str(TASK_ROWS))
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write synthetic clicks and an update message for every second click."""
    clicks = spark.range(N_CLICKS).selectExpr(
        "id % 1009 AS user_id",
        "id % 997 AS product_id",
        "timestamp_seconds(id * 60) AS click_ts",
        "double(id + 1) AS click_duration",
        "int(id % 5) AS page_views",
        "1D AS purchase_amt",
        "id AS msg_offset",
    )
    messages = clicks.filter("msg_offset % 2 = 0").selectExpr(
        "msg_offset",
        "0L AS msg_partition",
        "click_ts AS broker_ts",
        """binary(to_json(struct(
            user_id, product_id, click_duration, page_views, 2D AS purchase_amt,
            click_ts AS business_ts
        ), map('timestampFormat', 'yyyy-MM-dd HH:mm:ss', 'timeZone', 'UTC'))) AS msg_value""",
    )
    tables = {
        "click_log": collect_records(clicks.to(CLICK_SCHEMA)),
        "click_messages": collect_records(messages),
    }
    return write_tables(tmp_path_factory.mktemp("clicks"), **tables)


def count_rows_per_task(spark, output_dir):
    """Count the rows written by each task, using the task number and job ID in the file names."""
    output_df = spark.read.option("recursiveFileLookup", True).parquet(output_dir)
    tasks = output_df.select(
        F.substring_index("_metadata.file_name", ".", 1).alias("task")
    )
    return [n_rows for _, n_rows in tasks.groupBy("task").count().collect()]


def test_feature_refresh_limits_rows_per_task(spark, data_dir, tmp_path):
    run = StreamRun(f"{tmp_path}/output", f"{tmp_path}/progress")
    messages = stream_table(spark, data_dir, "click_messages")
    features = refresh_features(load_table(spark, data_dir, "click_log"), messages, run)
    for table, n_rows in {"history": N_CLICKS * 3 // 2, "features": N_CLICKS}.items():
        rows_per_task = count_rows_per_task(spark, f"{run.output}/{table}")
        assert sum(rows_per_task) == n_rows and max(rows_per_task) < 2 * TASK_ROWS
    assert_same_rows(features, run_sql(data_dir, sql.REFRESH_FEATURES_FROM_TOPIC))


def test_feature_job_limits_rows_per_task_and_reports_partition_count(
    spark, data_dir, tmp_path
):
    source = table_path(data_dir, "click_log")
    output = f"{tmp_path}/features"
    _, report = run_feature_job(spark, source, output, f"{tmp_path}/metrics.json")
    rows_per_task = count_rows_per_task(spark, output)
    assert sum(rows_per_task) == N_CLICKS and max(rows_per_task) < 2 * TASK_ROWS
    assert report.shuffle_partitions == len(rows_per_task)
    assert spark.conf.get(SHUFFLE_PARTITIONS_CONF) == "2"


@pytest.mark.parametrize(
    ("given", "used"),
    [("128MB", "16000"), ("1g", "16000"), ("15k", "15k"), ("900", "900")],
)
def test_task_sizing_preserves_settings_that_give_smaller_tasks(
    spark, set_conf, given, used
):
    set_conf(SHUFFLE_PARTITIONS_CONF, "1000")
    set_conf(MAX_PARTITION_BYTES_CONF, given)
    with task_sizing_for(spark.range(N_CLICKS)):
        assert spark.conf.get(SHUFFLE_PARTITIONS_CONF) == "1000"
        assert spark.conf.get(MAX_PARTITION_BYTES_CONF) == used
    assert spark.conf.get(MAX_PARTITION_BYTES_CONF) == given
