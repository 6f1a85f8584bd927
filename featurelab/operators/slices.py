"""Range-partition large groups into slices so that no task has to sort an entire group."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.columns import with_column_evaluated_once
from featurelab.operators.skew import SAMPLED_ROWS_PER_CHUNK, group_sample_by_key_sets
from featurelab.session import get_shuffle_partition_count

SLICE = "_slice"


@dataclass(frozen=True)
class RangeSlicer:
    """Range boundaries on `order` for large groups, stored as a `_cuts` array per `key_hash`."""

    keys: Sequence[str]
    order: Column
    cuts: DataFrame
    longest: int

    def assign(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add the `SLICE` column, which is non-decreasing in `order` and null for unsliced groups.

        Rows equal to a boundary get their own odd-numbered slice. With `how="inner"`, rows in
        unsliced groups are dropped.
        """
        hashed_df = df.withColumns(
            {
                "key_hash": F.xxhash64(*self.keys),
                "_order": self.order,
                "_passed": F.lit(0),
            }
        )
        search_df = hashed_df.join(F.broadcast(self.cuts), "key_hash", how)
        # Binary search for the number of boundaries <= the sort key, unrolled for code generation.
        for step in (2**bit for bit in reversed(range(self.longest.bit_length()))):
            next_index_sql = (
                f"_passed + if(get(_cuts, _passed + {step - 1}) <= _order, {step}, 0)"
            )
            search_df = search_df.withColumn("_passed", F.expr(next_index_sql))
        on_boundary_sql = "if(get(_cuts, _passed - 1) = _order, 1, 0)"
        slice_id = F.expr(f"if(isnull(_cuts), null, 2 * _passed - {on_boundary_sql})")
        # A predicate pushed down through the search would double in size at every step.
        return with_column_evaluated_once(search_df, SLICE, slice_id).select(
            *df.columns, SLICE
        )


def fit_slicers(
    sample_df: DataFrame | None, sort_key: Column, *key_sets: Sequence[str]
) -> list[RangeSlicer | None]:
    """Fit a slicer per key set on `sample_for_skew_detection` output; None if no group is large."""
    if sample_df is None:
        return [None] * len(key_sets)
    step = SAMPLED_ROWS_PER_CHUNK
    sorted_values = F.sort_array(F.collect_list(sort_key))
    bounds = F.array_distinct(
        F.filter(sorted_values, lambda _, index: index % step == step - 1)
    )
    bounds_df = group_sample_by_key_sets(sample_df, key_sets).agg(bounds.alias("_cuts"))
    # Collect the boundaries so every pass sees the same ones. There is only about one per chunk.
    all_bounds = bounds_df.filter(F.size("_cuts") > 0).toArrow()
    slicers: list[RangeSlicer | None] = []
    for key_set_index, keys in enumerate(key_sets):
        key_bounds = all_bounds.filter(
            pc.field("key_set") == key_set_index
        ).drop_columns("key_set")
        if key_bounds.num_rows:
            max_length = pc.max(pc.list_value_length(key_bounds["_cuts"])).as_py()
            slicers.append(
                RangeSlicer(
                    keys,
                    sort_key,
                    sample_df.sparkSession.createDataFrame(key_bounds),
                    max_length,
                )
            )
        else:
            slicers.append(None)
    return slicers


def is_boundary_slice() -> Column:
    """Return a predicate that matches boundary slices, in which all rows share one sort key."""
    return F.col(SLICE) % 2 == 1


def repartition_slices(
    sliced_df: DataFrame, keys: Sequence[str], split_ties: bool
) -> tuple[DataFrame, list[str]]:
    """Distribute each group's slices round-robin; return the rows and the window partition columns.

    Hash partitioning would give some tasks several times their share. Range boundaries cannot
    separate tied rows, whose number is unbounded. With `split_ties`, they stay split by input
    partition, so each window sees only a subset of them.
    """
    n_partitions = get_shuffle_partition_count(sliced_df.sparkSession)
    tie_salt = F.when(
        is_boundary_slice() & F.lit(split_ties), F.spark_partition_id()
    ).otherwise(0)
    round_robin_index = (
        F.hash(*keys).cast("bigint") + F.zeroifnull(F.shiftright(SLICE, 1)) + tie_salt
    )
    # Put the hash first so the sort can distinguish window partitions with a single comparison.
    partition_cols = {
        "_window": F.xxhash64(*keys, SLICE, tie_salt),
        "_task": F.pmod(round_robin_index, F.lit(n_partitions)).cast("int"),
    }
    return sliced_df.withColumns(partition_cols).repartitionById(
        n_partitions, "_task"
    ), [*partition_cols, SLICE, *keys]
