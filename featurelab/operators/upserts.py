"""Merge-on-read tables with one row per key and exactly-once writes per batch ID.

Write cost is proportional to batch size: each batch is stored as a separate part, and parts are
merged on read. They are compacted once `max_pending` accumulate. Key matching is null-safe.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from featurelab.functions.times import DAY
from featurelab.operators.cleaning import dedupe_by_key
from featurelab.operators.joins import broadcast_if_small, join_null_safe
from featurelab.operators.skew import find_hot_keys
from featurelab.operators.summaries import AggregationSpec
from featurelab.schemas import INT
from featurelab.session import task_sizing_for
from featurelab.sources.parts import PartManifest

DEFAULT_MAX_PENDING = 16

_EPOCH_DAY_COL = "epoch_day"


class UpsertTable:
    """A keyed table with last-write-wins upserts.

    If `time_key` names one of the keys, the base data is partitioned by UTC day.
    Without a `schema`, an existing table is opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None,
        keys: Sequence[str],
        max_pending: int = DEFAULT_MAX_PENDING,
        time_key: str | None = None,
    ) -> None:
        self._keys = keys
        self._max_pending = max_pending
        self._time_key = time_key
        self._folders = [_EPOCH_DAY_COL] if time_key else []
        partition_fields = [StructField(name, INT) for name in self._folders]
        self.parts = PartManifest(
            spark, path, schema and StructType([*schema, *partition_fields])
        )

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has already been applied."""
        return self.parts.has(batch_id)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._overlay(self.parts.read()).drop(*self._folders)

    def versions(self) -> DataFrame:
        """Return all row versions, including superseded ones, for callers that shuffle anyway.

        After a shuffle on any of the keys, `current` needs no additional shuffle.
        """
        return _union_with_part_index(self.parts.read()).drop(*self._folders)

    def current(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate the output of `versions`, keeping the latest version of each key."""
        return dedupe_by_key(versions_df, self._keys, [F.desc("_part")]).drop("_part")

    def rows_for(self, lookup_df: DataFrame, among: Column | None = None) -> DataFrame:
        """Return the current rows for the keys in `lookup_df`, which should be materialized or cached.

        With a `time_key`, only the days present in `lookup_df` are read. Stored rows that fail the
        `among` predicate are dropped before the join and treated as never written.
        """
        parts = [
            part if among is None else part.filter(among) for part in self.parts.read()
        ]
        if self._time_key:
            days_df = self._with_day(lookup_df).select(_EPOCH_DAY_COL)
            days = [day for (day,) in days_df.distinct().collect()]
            day_filter = F.col(_EPOCH_DAY_COL).isin(days) | (
                F.isnull(_EPOCH_DAY_COL) & F.lit(None in days)
            )
            parts = [part.filter(day_filter) for part in parts]
        keys_df = broadcast_if_small(lookup_df.select(*self._keys))
        versions_df = join_null_safe(
            _union_with_part_index(parts), keys_df, self._keys, "left_semi"
        )
        return self._latest(versions_df, len(parts)).drop(*self._folders)

    def upsert(self, df: DataFrame, batch_id: str) -> bool:
        """Upsert `df`, which must have unique keys. Return False if the batch was already applied."""
        if self.has(batch_id):
            return False
        self.parts.compact(
            self._max_pending,
            lambda parts: self._by_day(self._overlay(parts)),
            self._folders,
        )
        if self.parts.is_new():
            self.parts.add(self._by_day(self._with_day(df)), batch_id, self._folders)
        else:
            # A delta is too small to be worth partitioning by day until it is compacted.
            self.parts.add(self._with_day(df), batch_id)
        return True

    def load(
        self,
        raw_df: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame],
        batch_id: str,
    ) -> bool:
        """Deduplicate and upsert materialized rows. `deduplicate` must process each key independently.

        A new table is bulk-loaded with a single shuffle that co-locates rows by both key and day.
        """
        if not (self._time_key and self.parts.is_new()):
            return self.upsert(deduplicate(raw_df), batch_id)
        range_keys = [
            self._time_key,
            *[key for key in self._keys if key != self._time_key],
        ]
        with task_sizing_for(raw_df):
            [hot_keys] = find_hot_keys(raw_df, self._keys)
            non_hot_df = raw_df.filter(~hot_keys.is_hot()) if hot_keys else raw_df
            deduped_df = deduplicate(non_hot_df.repartitionByRange(*range_keys))
            if hot_keys:
                deduped_df = deduped_df.unionByName(
                    deduplicate(raw_df.filter(hot_keys.is_hot()))
                )
            # The partitioned write sorts by day anyway, and sorting by time improves compression.
            sorted_df = self._with_day(deduped_df).sortWithinPartitions(
                _EPOCH_DAY_COL, self._time_key
            )
            self.parts.add(sorted_df, batch_id, self._folders)
        return True

    def _by_day(self, df: DataFrame) -> DataFrame:
        """Rebalance by day so each task writes to few partitions. Skewed days are split."""
        return df.hint("rebalance", _EPOCH_DAY_COL) if self._time_key else df

    def _overlay(self, parts: Sequence[DataFrame]) -> DataFrame:
        base_df, *deltas = parts
        if not deltas:
            return base_df
        versions_df = _union_with_part_index(deltas)
        unchanged_df = join_null_safe(
            base_df, versions_df.select(*self._keys), self._keys, "left_anti"
        )
        return unchanged_df.unionByName(self._latest(versions_df, len(deltas)))

    def _latest(self, versions_df: DataFrame, n_parts: int) -> DataFrame:
        return self.current(versions_df) if n_parts > 1 else versions_df.drop("_part")

    def _with_day(self, df: DataFrame) -> DataFrame:
        if not self._time_key:
            return df
        return df.withColumn(
            _EPOCH_DAY_COL, F.floor(F.unix_seconds(self._time_key) / DAY).cast(INT)
        )


class AggregateTable:
    """A table of mergeable measures, to which each batch appends its partial aggregates.

    Without a `schema`, an existing table is opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: AggregationSpec,
        schema: StructType | None = None,
        max_pending: int = DEFAULT_MAX_PENDING,
    ) -> None:
        self._summary = spec
        self._max_pending = max_pending
        self.parts = PartManifest(spark, path, schema)

    def read(self) -> DataFrame:
        """Return the merged aggregates of all rows added so far."""
        return self._merge(self.parts.read())

    def add(self, df: DataFrame, batch_id: str) -> bool:
        """Aggregate `df` into the table. Return False if the batch was already applied."""
        if self.parts.has(batch_id):
            return False
        self.parts.compact(self._max_pending, self._merge)
        self.parts.add(self._summary.of(df), batch_id)
        return True

    def _merge(self, parts: Sequence[DataFrame]) -> DataFrame:
        return (
            self._summary.merge(reduce(DataFrame.union, parts))
            if len(parts) > 1
            else parts[0]
        )


def _union_with_part_index(parts: Sequence[DataFrame]) -> DataFrame:
    indexed_parts = [
        part.withColumn("_part", F.lit(index)) for index, part in enumerate(parts)
    ]
    return reduce(DataFrame.union, indexed_parts)
