"""Test input validation, idempotent writes and recovery from interrupted writes."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from featurelab.operators.summaries import AggregationSpec, sum_of
from featurelab.operators.upserts import UpsertTable, AggregateTable
from featurelab.schemas import BIGINT, CLICK_SCHEMA, MESSAGE_SCHEMA, STRING, schema_of
from featurelab.session import get_shuffle_partition_count
from featurelab.sources import files
from featurelab.sources.appends import AppendOnlyTable
from featurelab.sources.parts import PartManifest
from featurelab.sources.tables import read_csv, read_parquet, write_parquet
from featurelab.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from featurelab.sources.workspace import SHARED_FOLDER_CONF, get_shared_folder, stage
from tests.support import append_parquet_file, make_df, collect_records, tuples, utc

KEY_VALUE_SCHEMA = schema_of(key=STRING, value=BIGINT)


def make_key_value_df(spark, *rows):
    return make_df(spark, "key string, value bigint", rows)


def make_failing_df(spark):
    value = F.when(F.col("id") == 3, F.raise_error("stopped")).otherwise(F.col("id"))
    return spark.range(4, numPartitions=2).select(
        F.lit("x").alias("key"), value.alias("value")
    )


def test_read_parquet_rejects_invalid_inputs(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_parquet(spark, str(tmp_path / "missing"))
    with pytest.raises(ValueError, match="empty"):
        read_parquet(spark, str(tmp_path))
    with pytest.raises(ValueError, match="empty"):
        read_parquet(
            spark,
            append_parquet_file(tmp_path / "no_rows", "click_log", []),
            CLICK_SCHEMA,
        )
    with pytest.raises(ValueError, match="lacks the columns click_ts"):
        read_parquet(
            spark,
            append_parquet_file(tmp_path / "other", "click_events", [{}]),
            CLICK_SCHEMA,
        )


def test_rejects_output_path_containing_input(spark):
    files.require_no_path_overlap(spark, "/data/clicks", "/data/click")
    for target in ("/data/clicks/", "/data", "file:/data/x/../clicks"):
        with pytest.raises(ValueError, match="overwrite"):
            files.require_no_path_overlap(spark, "/data/clicks", target)


def test_write_parquet_overwrites_all_partitions(spark, tmp_path, set_conf):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    write_parquet(make_key_value_df(spark, ("a", 1)), str(tmp_path), ["key"])
    assert tuples(
        write_parquet(make_key_value_df(spark, ("b", 2)), str(tmp_path), ["key"])
    ) == [("b", 2)]
    assert all(
        path.name.endswith(".snappy.parquet") for path in tmp_path.rglob("part-*")
    )


def test_csv_types_are_inferred(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('n,x,text\n1,2.5,"a,""b"""\n')
    assert collect_records(read_csv(spark, str(tmp_path))) == [
        {"n": 1, "x": 2.5, "text": 'a,"b"'}
    ]


def test_stage_writes_to_shared_folder(spark):
    staged = stage(spark.range(3))
    assert all(
        spark.conf.get(SHARED_FOLDER_CONF) in path for path in staged.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder(master):
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONF):
        get_shared_folder(session)


@pytest.mark.parametrize(
    ("master", "chosen", "expected"),
    [("local[4]", None, 4), ("yarn", None, 200), ("yarn", "3", 3)],
)
def test_shuffle_partition_count_uses_config_or_default_for_master(
    master, chosen, expected
):
    session = Mock(
        **{"sparkContext.master": master, "sparkContext.defaultParallelism": 4}
    )
    session.conf.get = lambda key, default="200": chosen or default
    assert get_shuffle_partition_count(session) == expected


def test_append_is_atomic_and_idempotent_per_label(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert tuples(table.read()) == []
    assert table.append(make_key_value_df(spark, ("a", 1)), "first")
    assert not table.append(make_key_value_df(spark, ("a", 1)), "first")
    with pytest.raises(Exception, match="stopped"):
        table.append(make_failing_df(spark), "second")
    assert tuples(table.read()) == [("a", 1)]
    assert table.append(make_key_value_df(spark, ("a", 1)), "second")
    assert tuples(table.read()) == [("a", 1), ("a", 1)]
    with pytest.raises(ValueError, match="label"):
        table.append(make_key_value_df(spark), "../elsewhere")


def test_upserts_match_dict_updates_across_compactions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_pending=2)
    changes = [
        {"a": 1, None: 2},
        {"a": None, "b": 3},
        {"b": 0, None: 5},
        {},
        {"c": 6, "a": 7},
    ]
    expected = {}
    for batch_id, change in enumerate(changes):
        assert table.upsert(
            make_key_value_df(spark, *change.items()), f"change-{batch_id}"
        )
        expected |= change
        assert sorted(tuples(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert len(table.parts.read()) <= 3

    assert not table.upsert(make_key_value_df(spark, ("a", 99)), "change-0")
    with pytest.raises(Exception, match="stopped"):
        table.upsert(make_failing_df(spark), "interrupted")
    assert dict(tuples(table.read())) == expected
    assert not table.has("interrupted")


def test_small_upserts_are_compacted_without_rewriting_base_files(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_pending=2)
    table.upsert(
        spark.range(5_000).selectExpr("string(id) AS key", "0 AS value"), "first"
    )
    base_files = table.parts.read()[0].inputFiles()
    for batch_id, key in enumerate(["7", "7", "8", "new"], start=1):
        table.upsert(make_key_value_df(spark, (key, batch_id)), f"change-{batch_id}")
    assert tuples(table.read().filter("value > 0")) == [("7", 2), ("8", 3), ("new", 4)]
    requested_df = make_key_value_df(spark, ("7", 0), ("9", 0), (None, 0))
    assert tuples(table.rows_for(requested_df)) == [("7", 2), ("9", 0)]
    assert (
        table.read().count() == 5_001
        and table.parts.read()[0].inputFiles() == base_files
    )


def test_small_aggregate_batches_are_compacted_without_scanning_base_part(
    spark, tmp_path, monkeypatch
):
    spec = AggregationSpec(["key"], {"value": sum_of("value")})
    table = AggregateTable(spark, str(tmp_path), spec, KEY_VALUE_SCHEMA, max_pending=4)
    table.add(
        spark.range(50_000).selectExpr("string(id) AS key", "0 AS value"), "history"
    )
    [base_part], scanned, scan = (
        files.list_names(spark, str(tmp_path)),
        [],
        PartManifest._scan,
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            PartManifest,
            "_scan",
            lambda self, name: scanned.append(name) or scan(self, name),
        )
        patch.setattr(files, "list_names", None)
        for batch_id in range(50):
            assert table.add(
                make_key_value_df(spark, (str(batch_id % 2), 1)), f"stream-{batch_id}"
            )
            assert len(list(tmp_path.glob("rows-*"))) <= 10
    assert scanned and base_part not in scanned
    assert not table.add(make_key_value_df(spark, ("0", 1)), "stream-7")
    assert (tmp_path / "_manifest.json").stat().st_size < 1_000 and len(
        table.parts.unused()
    ) <= 5
    reader = AggregateTable(spark, str(tmp_path), spec)
    assert tuples(reader.read().filter("value > 0")) == [("0", 25), ("1", 25)]


def test_cleanup_preserves_folders_from_previous_runs(spark, tmp_path):
    UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).upsert(
        make_key_value_df(spark, ("a", 0)), "earlier"
    )
    [previous_part] = tmp_path.glob("rows-*")
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_pending=1)
    for batch_id in range(3):
        table.upsert(make_key_value_df(spark, ("a", batch_id)), f"change-{batch_id}")
    assert str(previous_part) in table.parts.unused() and tuples(table.read()) == [
        ("a", 2)
    ]


def test_key_lookup_prunes_day_partitions(spark, tmp_path):
    timestamps = [
        utc("2024-01-01"),
        utc("2024-01-02T23:59:59"),
        utc("2024-01-03"),
        None,
    ]
    df = make_df(spark, "at timestamp, value bigint", zip(timestamps, range(4)))
    table = UpsertTable(spark, str(tmp_path), df.schema, ["at"], time_key="at")
    table.upsert(df, "first")
    # Corrupt the partitions that should be pruned so that scanning them fails the test.
    for day in (19723, 19725):
        [path] = tmp_path.glob(f"*/epoch_day={day}/part-*")
        path.write_bytes(b"not Parquet")
    requested_df = df.filter("value IN (1, 3)")
    assert tuples(table.rows_for(requested_df)) == tuples(requested_df)


def test_folder_topic_partitions_by_key_with_unique_offsets(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path), "clicks")
    assert topic == FolderTopic(spark, f"{tmp_path}/clicks")
    batch = make_df(
        spark, "msg_key binary, msg_value binary", [(b"1", b"a"), (None, b"b")] * 3
    )
    outcomes = [topic.publish(batch, "one"), topic.publish(batch.limit(0), "nothing")]
    outcomes += [topic.publish(batch, "two"), topic.publish(batch, "one")]
    assert outcomes == [True, True, True, False]
    records = collect_records(topic.read())
    assert len({record["msg_offset"] for record in records}) == len(records) == 12
    assert (
        len({(record["msg_key"], record["msg_partition"]) for record in records}) == 2
    )


def test_kafka_columns_map_to_message_schema(spark):
    assert open_topic(spark, "kafka://a:1,b:2") == KafkaTopic(
        spark, "a:1,b:2", "ml_stream"
    )
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages = from_kafka_records(
        make_df(spark, schema, [(b"k", b"v", 3, 9, utc("2025-02-01"))])
    )
    assert messages.schema == MESSAGE_SCHEMA
    assert tuples(messages) == [(9, 3, b"k", b"v", utc("2025-02-01"))]
    assert collect_records(to_kafka_records(messages)) == [{"key": b"k", "value": b"v"}]


def test_kafka_batch_is_resent_only_after_failure(spark, tmp_path, monkeypatch):
    mock_save = Mock(side_effect=[ConnectionError, None, None])
    monkeypatch.setattr("pyspark.sql.DataFrameWriter.save", mock_save)
    batch = make_df(spark, "msg_key binary, msg_value binary", [(b"k", b"v")])

    def publish(label):
        return open_topic(spark, "kafka://a:1", receipts=str(tmp_path)).publish(
            batch, label
        )

    with pytest.raises(ConnectionError):
        publish("one")
    assert [publish("one"), publish("one"), publish("two")] == [True, False, True]
    assert mock_save.call_count == 3
