"""Skew detection: find groups that are too large for a single task.

A table is modeled as equal-sized chunks, a few per shuffle partition. A bounded sample identifies
the groups that fill at least one chunk. The sample only affects partitioning: every operator
returns the same result regardless of which groups are reported as hot.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from featurelab.session import get_shuffle_partition_count
from featurelab.sources.workspace import stage

# Groups below this row count are never split, since a single task processes them quickly.
MIN_CHUNK_ROWS_CONF = "spark.featurelab.minPieceRows"
DEFAULT_MIN_CHUNK_ROWS = 50_000

SAMPLED_ROWS_PER_CHUNK = 32
MIN_CHUNKS = 64
MAX_CHUNKS = 65_536


def get_chunk_count(spark: SparkSession) -> int:
    """Return the number of chunks, which also bounds the number of hot keys per key set."""
    return min(max(2 * get_shuffle_partition_count(spark), MIN_CHUNKS), MAX_CHUNKS)


def sample_for_skew_detection(
    df: DataFrame, n_rows: int | None = None
) -> DataFrame | None:
    """Sample about `SAMPLED_ROWS_PER_CHUNK` rows per chunk, or return None if `df` fits in one.

    `df` should be materialized: it is counted, unless `n_rows` is given, and then scanned again.
    """
    spark = df.sparkSession
    n_rows = df.count() if n_rows is None else n_rows
    min_chunk_rows = int(
        spark.conf.get(MIN_CHUNK_ROWS_CONF, str(DEFAULT_MIN_CHUNK_ROWS))
    )
    rows_per_chunk = max(
        n_rows / get_chunk_count(spark), min_chunk_rows, SAMPLED_ROWS_PER_CHUNK
    )
    if n_rows <= rows_per_chunk:
        return None
    return df.sample(SAMPLED_ROWS_PER_CHUNK / rows_per_chunk, seed=0)


def group_sample_by_key_sets(
    sample_df: DataFrame, key_sets: Sequence[Sequence[str]]
) -> GroupedData:
    """Group the sample by all key sets at once, on `key_set` (the set's index) and `key_hash`."""
    hashes = F.posexplode(F.array(*[F.xxhash64(*keys) for keys in key_sets]))
    return sample_df.select("*", hashes.alias("key_set", "key_hash")).groupBy(
        "key_set", "key_hash"
    )


@dataclass(frozen=True)
class HotKeys:
    """Groups that fill at least one chunk. `pieces` maps each hash of `keys` to its chunk count.

    The instance is falsy if there are no hot keys.
    """

    keys: Sequence[str]
    pieces: Mapping[int, int]
    flag: str | None = None

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        if self.flag:
            return F.col(self.flag)
        columns = ", ".join(f"`{key}`" for key in self.keys)
        # A SQL string sends thousands of literals to the JVM in a single call.
        return F.expr(
            f"xxhash64({columns}) IN ({', '.join(f'{h}L' for h in self.pieces)})"
        )

    def stage_apart(self, df: DataFrame) -> tuple[DataFrame, "HotKeys"]:
        """Stage hot and non-hot rows in separate partitions so each can be read independently.

        Return the staged rows with an added flag column, and a `HotKeys` that uses it as `flag`.
        """
        if not self:
            return stage(df), self
        flag_col = "in_hot_group"
        return stage(df.withColumn(flag_col, self.is_hot()), [flag_col]), replace(
            self, flag=flag_col
        )


def find_hot_keys(
    df: DataFrame, *key_sets: Sequence[str], n_rows: int | None = None
) -> list[HotKeys]:
    """Find the hot keys of each key set from a single sample of a materialized DataFrame."""
    chunk_counts: list[dict[int, int]] = [{} for _ in key_sets]
    sample_df = sample_for_skew_detection(df, n_rows) if key_sets else None
    if sample_df is not None:
        group_sizes_df = group_sample_by_key_sets(sample_df, key_sets).count()
        # Safe to collect: only about `get_chunk_count` groups per key set can fill a chunk.
        hot_groups = group_sizes_df.filter(
            F.col("count") >= SAMPLED_ROWS_PER_CHUNK
        ).collect()
        for key_set_index, key_hash, n_sampled in hot_groups:
            chunk_counts[key_set_index][key_hash] = (
                n_sampled // SAMPLED_ROWS_PER_CHUNK + 1
            )
    return [HotKeys(keys, counts) for keys, counts in zip(key_sets, chunk_counts)]


def row_salt(df: DataFrame, n_salts: Column) -> Column:
    """Return a uniformly distributed salt in `[0, n_salts)` that is stable across task retries.

    The hash includes the input partition ID, so exact duplicates are distributed as well.
    """
    return F.pmod(F.xxhash64(*df.columns, F.spark_partition_id()), n_salts)
