"""Assignment of rows to the numbered output partitions of a table.

An output partition is a directory, `partition_no=<k>`, that many tasks write files to. The
partition count therefore does not limit parallelism: a user with a third of all rows belongs to
one partition but is still written by many tasks.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.operators.joins import Lookup, join_lookups
from featurelab.operators.ordered import running_total
from featurelab.session import get_shuffle_partition_count
from featurelab.sources.tables import validate_partition_count
from featurelab.sources.workspace import stage

PARTITION_COL = "partition_no"
DEFAULT_PARTITIONS = 8

# The low 33 bits of `monotonically_increasing_id` hold the row index within a task.
_ROWS_PER_TASK = 2**33


def partition_by_key(
    df: DataFrame, n_partitions: int, key: str = "user_id"
) -> DataFrame:
    """Add a partition number by hashing the key. All null keys map to the same partition."""
    validate_partition_count(n_partitions)
    # Matches Spark's shuffle hash, so data already shuffled by the key produces a few large files.
    return df.withColumn(PARTITION_COL, F.pmod(F.hash(key), F.lit(n_partitions)))


def cluster_by_key(df: DataFrame, n_partitions: int, key: str = "user_id") -> DataFrame:
    """Apply `partition_by_key` and cluster the rows so each key is contiguous within a file.

    Keys are hashed into about one bucket per task. Each bucket falls within one partition, so it
    produces one file. Spark splits a bucket skewed by a hot key across several tasks.
    """
    partitioned = partition_by_key(df, n_partitions, key)
    n_buckets = n_partitions * math.ceil(
        get_shuffle_partition_count(df.sparkSession) / n_partitions
    )
    bucketed = partitioned.withColumn("_slot", F.pmod(F.hash(key), F.lit(n_buckets)))
    return (
        bucketed.hint("rebalance", "_slot")
        .drop("_slot")
        .sortWithinPartitions(PARTITION_COL, key)
    )


def rebalance(df: DataFrame, n_partitions: int) -> DataFrame:
    """Add a partition number that splits the materialized `df` into equal, contiguous row ranges.

    A first pass counts the rows per task. Rows are not shuffled, and most tasks write one file.
    Both passes need the same input splits, so call this and use its result in `fixed_file_splits`.
    """
    validate_partition_count(n_partitions)
    row_index = F.monotonically_increasing_id() % _ROWS_PER_TASK
    indexed = df.withColumns({"_task": F.spark_partition_id(), "_turn": row_index})
    task_counts = stage(indexed.groupBy("_task").count())
    totals = running_total(task_counts, F.col("_task"), "_rows", F.col("count"))
    offsets = totals.select(
        "_task", "_rows_total", (F.col("_rows") - F.col("count")).alias("_start")
    )
    partition_no = F.expr(f"(_start + _turn) * {n_partitions} div _rows_total").cast(
        "int"
    )
    with_offsets = join_lookups(indexed, Lookup.measured(offsets, ["_task"]))
    return with_offsets.select(*df.columns, partition_no.alias(PARTITION_COL))
