"""Message topics backed by Kafka or by a directory that emulates it.

Both publish rows with the binary columns `msg_key` and `msg_value`, and both return records that
conform to `schemas.MESSAGE_SCHEMA`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from featurelab.schemas import MESSAGE_SCHEMA
from featurelab.session import get_shuffle_partition_count
from featurelab.sources import files
from featurelab.sources.appends import AppendOnlyTable, validate_label
from featurelab.sources.tables import DEFAULT_BATCH_LIMIT, stream_parquet

DEFAULT_TOPIC = "ml_stream"
KAFKA_SCHEME = "kafka://"


class Topic(Protocol):
    """The broker interface used by producers and consumers."""

    def publish(self, messages: DataFrame, label: str) -> bool:
        """Publish a batch. Skip it and return False if its label is already recorded."""

    def read_stream(self) -> DataFrame:
        """Stream the topic from the earliest offset."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic. Batches are published atomically, once per label.

    Records are partitioned by key, and offsets are increasing but not consecutive. Columns other
    than the key and value are stored with the record, like headers.
    """

    spark: SparkSession
    path: str
    n_partitions: int = 8
    read_options: Mapping[str, str] = field(default_factory=lambda: DEFAULT_BATCH_LIMIT)

    def publish(self, messages: DataFrame, label: str) -> bool:
        offset_path = f"{self.path}/_next_offset.json"

        def write_batch(path: str) -> None:
            base_offset = (
                files.read_json(self.spark, offset_path)
                if files.exists(self.spark, offset_path)
                else 0
            )
            metadata_columns = {
                "msg_offset": F.monotonically_increasing_id() + base_offset,
                "msg_partition": F.pmod(
                    F.xxhash64("msg_key"), F.lit(self.n_partitions)
                ),
                "broker_ts": F.current_timestamp(),
            }
            observation = Observation()
            records = messages.withColumns(metadata_columns)
            records.observe(
                observation, F.max("msg_offset").alias("last")
            ).write.parquet(path)
            # Reserve offsets before committing the batch, so a crash in between only leaves a gap.
            files.write_json(
                self.spark,
                offset_path,
                (observation.get.get("last") or base_offset) + 1,
            )

        return files.publish_once(
            self.spark, f"{self.path}/batch={validate_label(label)}", write_batch
        )

    def read_stream(self) -> DataFrame:
        options = {**self.read_options, "recursiveFileLookup": "true"}
        return stream_parquet(self.spark, self.path, MESSAGE_SCHEMA, options)

    def read(self) -> DataFrame:
        """Return all records published so far."""
        return AppendOnlyTable(self.spark, self.path, MESSAGE_SCHEMA).read()


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The spark-sql-kafka connector must be on the classpath.

    If a `receipts` directory is set, fully published batches are not sent again. The connector
    itself is at-least-once: a retried task or an interrupted batch produces duplicate records, so
    consumers should deduplicate.
    """

    spark: SparkSession
    bootstrap_servers: str
    name: str
    max_records_per_batch: int = 50_000_000
    receipts: str | None = None

    def publish(self, messages: DataFrame, label: str) -> bool:
        marker_path = (
            self.receipts
            and f"{self.receipts}/{self.name}/{validate_label(label)}.json"
        )
        if marker_path and files.exists(self.spark, marker_path):
            return False
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
        }
        to_kafka_records(messages).write.format("kafka").options(**options).save()
        if marker_path:
            files.write_json(self.spark, marker_path, options)
        return True

    def read_stream(self) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.max_records_per_batch),
            # A hot key skews its Kafka partition; this splits a partition across several tasks.
            "minPartitions": str(get_shuffle_partition_count(self.spark)),
        }
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the columns that the Kafka sink expects."""
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to `schemas.MESSAGE_SCHEMA`."""
    position_columns = ["offset", F.col("partition").cast("bigint")]
    return records.select(*position_columns, "key", "value", "timestamp").toDF(
        *MESSAGE_SCHEMA.names
    )


def open_topic(
    spark: SparkSession,
    broker: str,
    name: str = DEFAULT_TOPIC,
    receipts: str | None = None,
) -> Topic:
    """Open topic `name` at `kafka://host:port[,host:port]`, or as a directory under any other path.

    Kafka does not store batch labels, so producers pass a `receipts` directory for commit markers.
    """
    if broker.startswith(KAFKA_SCHEME):
        return KafkaTopic(
            spark, broker.removeprefix(KAFKA_SCHEME), name, receipts=receipts
        )
    return FolderTopic(spark, f"{broker.rstrip('/')}/{name}")
