"""Partial aggregates that can be computed per salt, batch or micro-batch and then merged."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Measure(NamedTuple):
    """A partial aggregate expression and the aggregate function that merges its results."""

    partial: Column
    merge: Callable[[Column | str], Column]


def count_of(column: Column | str = "*") -> Measure:
    """Return a mergeable count of all rows, or of the non-null values in `column`."""
    return Measure(F.count(column), F.sum)


def count_where(condition: Column) -> Measure:
    """Return a mergeable count of the rows that match `condition`."""
    return Measure(F.count_if(condition), F.sum)


def sum_of(column: Column | str) -> Measure:
    """Return a mergeable sum of `column`."""
    return Measure(F.sum(column), F.sum)


def min_of(column: Column | str) -> Measure:
    """Return a mergeable minimum of `column`."""
    return Measure(F.min(column), F.min)


def max_of(column: Column | str) -> Measure:
    """Return a mergeable maximum of `column`."""
    return Measure(F.max(column), F.max)


class AggregationSpec(NamedTuple):
    """Grouping keys and named measures. For a mean, track a sum and a count and divide at the end."""

    keys: Sequence[str]
    measures: Mapping[str, Measure]

    def of(self, df: DataFrame) -> DataFrame:
        """Compute partial aggregates for one subset of the data."""
        partial_exprs = [
            measure.partial.alias(name) for name, measure in self.measures.items()
        ]
        return df.groupBy(*self.keys).agg(*partial_exprs)

    def merge(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""
        merge_exprs = [
            measure.merge(name).alias(name) for name, measure in self.measures.items()
        ]
        return partials_df.groupBy(*self.keys).agg(*merge_exprs)


def salted_aggregate(
    df: DataFrame, spec: AggregationSpec, distinct_cols: Mapping[str, str]
) -> DataFrame:
    """Compute `spec.of(df)` plus exact distinct counts of `distinct_cols`, keyed by output name.

    Each row is replicated once per counted column and salted with that column's value. This spreads
    a group across all tasks, and counting its salts gives the distinct counts. It takes one scan
    and two shuffles, both of partial aggregates.
    """
    columns = list(distinct_cols.values())
    replica_index = F.col("_turn")
    salts = {
        f"_salt_{i}": F.when(replica_index == i, F.col(name))
        for i, name in enumerate(columns)
    }
    replicated_df = df.withColumn("_turn", F.explode(F.lit(list(range(len(columns))))))
    salted_spec = AggregationSpec([*spec.keys, "_turn", *salts], spec.measures)
    partials_df = salted_spec.of(replicated_df.withColumns(salts))
    merge_exprs = [
        measure.merge(F.when(replica_index == 0, F.col(name))).alias(name)
        for name, measure in spec.measures.items()
    ]
    distinct_counts = [
        F.count(salt).alias(name) for name, salt in zip(distinct_cols, salts)
    ]
    return partials_df.groupBy(*spec.keys).agg(*merge_exprs, *distinct_counts)
