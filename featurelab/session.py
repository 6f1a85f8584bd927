"""Build a Spark session with the settings the jobs are tuned for.

Jobs produce the same results in an externally created session, regardless of its time zone.
"""

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

# A task can sort and deduplicate this many clicks, including features, in a few hundred MB.
TASK_ROWS_CONF = "spark.featurelab.taskRows"
DEFAULT_TASK_ROWS = 2**19

# Spark sizes partitions by compressed bytes, but a click can be up to 12x larger in memory.
_BYTES_PER_TASK_ROW = {
    "spark.sql.files.maxPartitionBytes": 64,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32,
}

# An Arrow batch of long strings is held in several off-heap copies when sent to a Python worker.
SMALL_ARROW_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20)
}

# For intermediate copies of a full input, where Zstandard output is about 25% smaller than Snappy.
ZSTD_PARQUET_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}

# The default, INT96, is larger, slower to decode and has no statistics for row group pruning.
TIMESTAMP_MICROS_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

SETTINGS = {
    **SMALL_ARROW_BATCH_SETTINGS,
    **TIMESTAMP_MICROS_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Sketches cover a few hundred groups; above this threshold Spark uses sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # A job generates a few hundred classes, which streaming queries and model fitting reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes at run time, and a class loader per session slows every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of each expression costs several JVM calls per operator.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to spark-submit."""
    conf = SparkConf().setAll(list({**SETTINGS, **(overrides or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.appName("featurelab").config(conf=conf).getOrCreate()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def fixed_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily pin file splits so they do not vary with the number of active executors."""
    conf_key = "spark.sql.files.minPartitionNum"
    min_partitions = spark.conf.get(conf_key, None) or str(
        spark.sparkContext.defaultParallelism
    )
    return using_settings(spark, {conf_key: min_partitions})


def task_sizing_for(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily size partitions so tasks on a materialized or cached DataFrame fit in memory.

    With a fixed partition count, a large table spills to disk on every sort. Settings that already
    produce smaller partitions are left unchanged.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))
    byte_limits = {
        key: rows_per_task * row_bytes for key, row_bytes in _BYTES_PER_TASK_ROW.items()
    }
    overrides = {
        key: limit
        for key, limit in byte_limits.items()
        if _parse_byte_size(spark.conf.get(key)) > limit
    }
    n_tasks = math.ceil(df.count() / rows_per_task)
    n_cores = spark.sparkContext.defaultParallelism
    if n_tasks > int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)):
        overrides[SHUFFLE_PARTITIONS_CONF] = n_cores * math.ceil(n_tasks / n_cores)
    return using_settings(spark, {key: str(value) for key, value in overrides.items()})


def _parse_byte_size(size: str) -> int:
    """Parse a size string such as "64MB", "16k" or "1024" into bytes."""
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE cannot coalesce, such as in streaming.

    Use the session setting if it is explicitly set; otherwise derive it from the number of cores.
    """
    if configured_partitions := spark.conf.get(SHUFFLE_PARTITIONS_CONF, None):
        return int(configured_partitions)
    n_cores = spark.sparkContext.defaultParallelism
    return (
        n_cores
        if is_local(spark)
        else max(n_cores, int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)))
    )
