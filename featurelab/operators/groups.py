"""Group-level aggregates added to every row of the group."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window

from featurelab.functions.columns import alias_columns
from featurelab.operators.joins import Lookup, join_lookups
from featurelab.operators.skew import HotKeys, find_hot_keys
from featurelab.sources.workspace import stage

Transform = Callable[[DataFrame], DataFrame]


class Grouping(NamedTuple):
    """Named aggregates grouped by `keys`. Null keys form their own group."""

    keys: Sequence[str]
    aggregates: Mapping[str, Column]

    def table(self, rows: DataFrame) -> DataFrame:
        """Compute the aggregates as a lookup table with one row per group."""
        return rows.groupBy(*self.keys).agg(*alias_columns(self.aggregates))


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def add_group_features(
    rows: DataFrame,
    *groupings: Grouping,
    hot: HotKeys | None = None,
    before: Transform = _identity,
    after: Transform = _identity,
) -> DataFrame:
    """Add the aggregates of a grouping, and of any finer groupings, to the materialized `rows`.

    Non-skewed groups are shuffled once and use window functions. `hot` groups would overload a
    single task, so they use partial aggregation instead and the results are joined back.

    `before` and `after` are transforms that operate within the first grouping's groups, such as
    deduplication. Running them here reuses that shuffle instead of adding another.
    """
    keys = groupings[0].keys
    if not all(set(keys) <= set(grouping.keys) for grouping in groupings):
        raise ValueError(f"every grouping must include the keys {keys}")
    if hot is None:
        [hot] = find_hot_keys(rows, keys)

    non_skewed_df = before(
        (rows.filter(~hot.is_hot()) if hot else rows).repartition(*keys)
    )
    # Apply the finest grouping first so the coarser windows can reuse its sort.
    for grouping in reversed(groupings):
        window = Window.partitionBy(*grouping.keys)
        window_cols = {
            name: agg.over(window) for name, agg in grouping.aggregates.items()
        }
        non_skewed_df = non_skewed_df.withColumns(window_cols)
    if not hot:
        return after(non_skewed_df)

    skewed_df = rows.filter(hot.is_hot())
    if before is not _identity:
        skewed_df = stage(before(skewed_df))
    lookups = [Lookup.measured(stage(g.table(skewed_df)), g.keys) for g in groupings]
    return after(non_skewed_df).unionByName(after(join_lookups(skewed_df, *lookups)))
