"""Run streaming queries that write to tables with exactly-once semantics."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from featurelab.operators.summaries import AggregationSpec
from featurelab.operators.upserts import UpsertTable, AggregateTable
from featurelab.session import (
    SHUFFLE_PARTITIONS_CONF,
    get_shuffle_partition_count,
    using_settings,
)
from featurelab.sources import files
from featurelab.sources.appends import AppendOnlyTable
from featurelab.sources.tables import create_small_dataframe
from featurelab.sources.workspace import new_scratch_path

# Takes a micro-batch and its unique label, and returns whether it consumed the batch.
Sink = Callable[[DataFrame, str], bool]
BatchTransform = Callable[[DataFrame], DataFrame]

# State is never evicted, so it belongs on disk rather than on the executors' heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """The output location, checkpoint location and trigger of a streaming job.

    Without an `interval`, such as "30 seconds", the job processes the available data and stops.
    A job restarted with the same `progress` directory resumes from its checkpoint.
    """

    output: str
    progress: str
    interval: str | None = None

    @classmethod
    def in_workspace(cls, spark: SparkSession, purpose: str) -> "StreamRun":
        """Create a run in a new shared scratch directory, reading the stream from the start."""
        run_dir = new_scratch_path(spark, purpose)
        return cls(f"{run_dir}/output", f"{run_dir}/progress")

    def route(
        self, stream: DataFrame, *, cache: bool = False, **transforms: BatchTransform
    ) -> list[DataFrame]:
        """Append each batch transform's output to the table of the same name; return the tables."""
        tables = [
            AppendOnlyTable(
                stream.sparkSession,
                f"{self.output}/{name}",
                _infer_output_schema(transform, stream),
            )
            for name, transform in transforms.items()
        ]

        def make_append_sink(table: AppendOnlyTable, transform: BatchTransform) -> Sink:
            return lambda batch, batch_label: table.append(
                transform(batch), batch_label
            )

        self.execute(
            stream, *map(make_append_sink, tables, transforms.values()), cache=cache
        )
        return [table.read() for table in tables]

    def upsert(
        self, aggregate: DataFrame, table_name: str, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert the updated groups of a streaming aggregate into a table and return the table."""
        table = UpsertTable(
            aggregate.sparkSession,
            f"{self.output}/{table_name}",
            aggregate.schema,
            keys,
        )
        self.execute(aggregate, table.upsert)
        return table.read()

    def accumulate(
        self, stream: DataFrame, table_name: str, agg_spec: AggregationSpec
    ) -> None:
        """Merge each micro-batch's partial aggregates into a table.

        The running totals are stored in the table, so they need no streaming state or watermark.
        """
        schema = _infer_output_schema(agg_spec.of, stream)
        table = AggregateTable(
            stream.sparkSession, f"{self.output}/{table_name}", agg_spec, schema
        )
        self.execute(stream, table.add)

    def execute(self, stream: DataFrame, *sinks: Sink, cache: bool = False) -> None:
        """Write every micro-batch to the sinks. A replayed batch keeps its original label.

        To read the source only once, batches are cached if there are multiple sinks or `cache`
        is set.
        """
        spark = stream.sparkSession
        writer_id = self._writer_id(spark)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if cache or len(sinks) > 1:
                batch.persist()
            try:
                consumed = [sink(batch, f"{writer_id}-{batch_id}") for sink in sinks]
                if not any(consumed):
                    # Force evaluation: streaming state only advances when the batch is computed.
                    batch.write.format("noop").mode("append").save()
            finally:
                batch.unpersist()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with using_settings(spark, _get_unset_state_defaults(spark)):
            query = writer.option("checkpointLocation", self.progress).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _writer_id(self, spark: SparkSession) -> str:
        """Get or create the checkpoint's id, which keeps labels unique when batch ids restart."""
        path = f"{self.progress}/_writer.json"
        if not files.exists(spark, path):
            files.write_json(spark, path, f"stream{uuid.uuid4().hex[:12]}")
        return files.read_json(spark, path)


def _infer_output_schema(transform: BatchTransform, stream: DataFrame) -> StructType:
    return transform(
        create_small_dataframe(stream.sparkSession, [], stream.schema)
    ).schema


def _get_unset_state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for state configs unset in the session. A query copies them at startup."""
    defaults = {
        **_STATE_STORE_DEFAULTS,
        SHUFFLE_PARTITIONS_CONF: str(get_shuffle_partition_count(spark)),
    }
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
