"""Running totals within groups of any size.

An ordered window processes a whole group in one task. To avoid this, large groups are
range-partitioned into slices. Each slice is summed independently, then offset by the totals of
the preceding slices. All functions scan their input more than once, so it should be materialized.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.functions.columns import alias_columns
from featurelab.operators.joins import Lookup, join_lookups, join_null_safe
from featurelab.operators.skew import sample_for_skew_detection
from featurelab.operators.slices import (
    SLICE,
    RangeSlicer,
    repartition_slices,
    fit_slicers,
)
from featurelab.sources.workspace import stage

_MAX_INLINE_TIMESTAMPS = 100


class SumSpec(NamedTuple):
    """Named expressions to sum, grouped by `keys`. Null keys form their own group."""

    keys: Sequence[str]
    terms: Mapping[str, Column]


def running_totals(df: DataFrame, sort_key: Column, spec: SumSpec) -> DataFrame:
    """Add each term's inclusive running total, and its group total as `<name>_total`.

    `sort_key` may have any sortable type and must not be null. Rows with the same sort key are
    processed by one task, so aggregate them first.
    """
    [slicer] = fit_slicers(sample_for_skew_detection(df), sort_key, spec.keys)
    partitioned, keys = df, spec.keys
    if slicer:
        partitioned, keys = repartition_slices(
            _with_slice_offsets(df, df, slicer, spec), keys, split_ties=False
        )
    running_window = Window.partitionBy(*keys).orderBy(sort_key)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name, term in spec.terms.items():
        running_sum = F.sum(term).over(running_window)
        total = F.sum(term).over(full_window)
        if slicer:
            running_sum += F.zeroifnull(f"_earlier_{name}")
            total = F.coalesce(f"_whole_{name}", total)
        totals |= {name: running_sum, f"{name}_total": total}
    return partitioned.select(*df.columns, *alias_columns(totals))


def totals_before(df: DataFrame, time_col: str, *specs: SumSpec) -> DataFrame:
    """Add each term's sum over the group's rows with a strictly earlier `time_col`, or 0 if none.

    `time_col` must not be null. Rows with the same timestamp do not contribute to each other's
    sums, so even a hot timestamp is spread across tasks. Each spec costs one shuffle of `df`.
    """
    df = df.withColumn("_instant", F.unix_micros(time_col))
    slicers = fit_slicers(
        sample_for_skew_detection(df), F.col("_instant"), *[s.keys for s in specs]
    )
    result = df
    for spec, slicer in zip(specs, slicers):
        partitioned, keys = result, spec.keys
        if slicer:
            with_offsets = _with_slice_offsets(result, df, slicer, spec)
            partitioned, keys = repartition_slices(with_offsets, keys, split_ties=True)
        time_window = Window.partitionBy(*keys).orderBy("_instant")
        preceding_window = time_window.rangeBetween(Window.unboundedPreceding, -1)
        totals = {}
        for name, term in spec.terms.items():
            totals[name] = F.zeroifnull(F.sum(term).over(preceding_window))
            if slicer:
                totals[name] += F.zeroifnull(f"_earlier_{name}")
        result = partitioned.select(*result.columns, *alias_columns(totals))
    return result.drop("_instant")


def running_total(
    df: DataFrame, sort_key: Column, name: str, term: Column
) -> DataFrame:
    """Compute `running_totals` for a single term over the whole table."""
    # Spark would constant-fold a literal key and then use a nested loop join for the slices.
    single_group_df = df.withColumn("_all", F.hash(sort_key) % 1)
    return running_totals(
        single_group_df, sort_key, SumSpec(["_all"], {name: term})
    ).drop("_all")


def add_row_number(df: DataFrame, sort_key: Column, name: str) -> DataFrame:
    """Add a 1-based row number ordered by `sort_key`, which must be unique."""
    return running_total(df, sort_key, name, F.lit(1)).drop(f"{name}_total")


def add_as_of_count(
    df: DataFrame, time_col: str, timestamps: DataFrame, name: str
) -> DataFrame:
    """Add the number of `timestamps` at or before each row's `time_col`.

    `timestamps` is a materialized single-column table. The count is the position of the latest
    matching timestamp, which turns an as-of join into an equi-join. A small set of timestamps is
    inlined in the query plan; a large one is unioned and sorted with the distinct times in `df`.
    """
    increments = timestamps.select(F.unix_micros(timestamps.columns[0]), F.lit(1)).toDF(
        "_at", "_step"
    )
    with_micros = df.withColumn("_at", F.unix_micros(time_col))
    if (
        len(collected := increments.take(_MAX_INLINE_TIMESTAMPS + 1))
        <= _MAX_INLINE_TIMESTAMPS
    ):
        count_sql = "".join(f" + if(_at >= {micros}L, 1, 0)" for micros, _ in collected)
        return with_micros.select(*df.columns, F.expr(f"0L{count_sql}").alias(name))
    grouped = increments.union(with_micros.select("_at", F.lit(0)).dropna()).groupBy(
        "_at"
    )
    increments_by_time = stage(grouped.agg(F.sum("_step").alias("_step")))
    counts = running_total(increments_by_time, F.col("_at"), name, F.col("_step"))
    joined = join_lookups(
        with_micros, Lookup(counts.select("_at", name), ["_at"], is_small=False)
    )
    return joined.select(*df.columns, F.zeroifnull(name).alias(name))


def _with_slice_offsets(
    df: DataFrame, source_df: DataFrame, slicer: RangeSlicer, spec: SumSpec
) -> DataFrame:
    """Add each row's slice and the sums over preceding slices (`_earlier`) and group (`_whole`).

    The sums are computed from `source_df`, which has the same rows and is cheaper to scan.
    """
    slice_window = Window.partitionBy(*spec.keys).orderBy(SLICE)
    frames = {
        "earlier": slice_window.rowsBetween(Window.unboundedPreceding, -1),
        "whole": slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    totals = {
        f"_{prefix}_{name}": F.sum(F.sum(term)).over(frame)
        for name, term in spec.terms.items()
        for prefix, frame in frames.items()
    }
    offsets = (
        slicer.assign(source_df, "inner")
        .groupBy(*spec.keys, SLICE)
        .agg(*alias_columns(totals))
    )
    # Safe to broadcast: there are at most three slices per range boundary.
    return join_null_safe(slicer.assign(df), F.broadcast(offsets), [*spec.keys, SLICE])
