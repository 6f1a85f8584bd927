"""Approximate profiling with mergeable sketches, whose memory use is independent of row count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^15 registers give a standard error of 0.6%.
_HLL_PRECISION = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000

# Number of tasks in the first merge stage for each group's partial sketches.
_SKETCH_MERGE_FAN_IN = 1024
# Minimum number of sketch-building tasks, in case the cluster has not scaled up yet.
_MIN_SKETCH_TASKS = 256


def estimate_distinct_counts(
    df: DataFrame, group_col: str, period_col: str, distinct_cols: Mapping[str, str]
) -> DataFrame:
    """Estimate distinct counts per group and period, plus group totals flagged `all_periods`.

    `distinct_cols` maps output names to input columns. Totals merge the per-period sketches.
    """
    salted_df = df.withColumn("_salt", F.spark_partition_id() % _SKETCH_MERGE_FAN_IN)
    sketches_df = salted_df.groupBy(group_col, period_col, "_salt").agg(
        F.count("*").alias("n_rows"),
        *[
            F.hll_sketch_agg(column, _HLL_PRECISION).alias(name)
            for name, column in distinct_cols.items()
        ],
    )
    return sketches_df.groupingSets(
        [[group_col, period_col], [group_col]], group_col, period_col
    ).agg(
        (F.grouping(period_col) == 1).alias("all_periods"),
        F.sum("n_rows").alias("n_rows"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in distinct_cols
        ],
    )


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], min_share: float
) -> DataFrame:
    """Return the non-null values of same-typed `keys` that occur in at least `min_share` of rows.

    A frequent-items sketch with `2 / min_share` counters finds candidates with no false
    negatives. A second pass counts only the candidates, so the reported counts are exact.
    """
    total_rows = df.count()
    candidates = (
        _coalesce_to_core_count(df).freqItems(list(keys), min_share / 2).first()
    )
    candidates_df = df.select(
        *[
            F.when(F.col(key).isin(values), F.col(key)).alias(key)
            for key, values in zip(keys, candidates)
        ]
    )
    return (
        candidates_df.unpivot([], list(keys), "key_name", "key_value")
        .dropna()
        .groupBy("key_name", "key_value")
        .agg(F.count("*").alias("n_rows"))
        .filter(F.try_divide("n_rows", F.lit(total_rows)) >= min_share)
        .withColumn("total_rows", F.lit(total_rows).cast("bigint"))
    )


def estimate_quantiles(
    df: DataFrame, group_col: str, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return one approximate quantile per group, `column_name` and `pct`, with the group's `n_rows`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = (
        _coalesce_to_core_count(df)
        .groupBy(group_col)
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.percentile_approx(
                    F.col(name).cast("double"), probabilities, _QUANTILE_ACCURACY
                ).alias(name)
                for name in columns
            ],
        )
    )
    values_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "values")
    return (
        quantiles_df.unpivot(
            [group_col, "n_rows"], list(columns), "column_name", "values"
        )
        .select("*", F.explode(values_by_percentile).alias("pct", "approx_value"))
        .select(group_col, "column_name", "pct", "n_rows", "approx_value")
    )


def _coalesce_to_core_count(df: DataFrame) -> DataFrame:
    """Coalesce so the sketch count in a single-stage merge scales with cluster size, not input size."""
    return df.coalesce(
        max(df.sparkSession.sparkContext.defaultParallelism, _MIN_SKETCH_TASKS)
    )
