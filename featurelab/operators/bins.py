"""Quantile binning, and collapsing rows with identical bins into weighted rows."""

import math
import sys
from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.operators.ordered import SumSpec, running_totals
from featurelab.sources.workspace import scratch_tables

WEIGHT_COL = "_weight"


def fit_bins(df: DataFrame, features: Sequence[str], max_bins: int) -> Bucketizer:
    """Fit roughly equal-frequency bins, numbered from 1, for each finite feature.

    Splits are derived from exact ranks, so they do not depend on partitioning or row order. They
    lie midway between adjacent values. A feature with at most `max_bins` distinct values gets one
    bin per value.
    """
    values = F.posexplode(F.array(*[F.col(name).cast("double") for name in features]))
    value_counts = (
        df.select(values.alias("feature", "value")).groupBy("feature", "value").count()
    )
    sum_spec = SumSpec(["feature"], {"rank": F.col("count"), "position": F.lit(1)})
    quantile_bin = F.floor(
        (F.col("rank") - F.col("count") / 2) * max_bins / F.col("rank_total")
    )
    bin_id = F.when(F.col("position_total") <= max_bins, F.col("position")).otherwise(
        quantile_bin
    )
    with scratch_tables(df.sparkSession) as materialize:
        bins = running_totals(
            materialize(value_counts), F.col("value"), sum_spec
        ).groupBy("feature", bin_id)
        bin_ranges = sorted(
            bins.agg(F.min("value").alias("low"), F.max("value").alias("top")).collect()
        )

    def compute_splits(feature_index: int) -> list[float]:
        adjacent_bins = pairwise(
            row for row in bin_ranges if row.feature == feature_index
        )
        midpoints = [
            math.nextafter(a.top / 2 + b.low / 2, b.low) for a, b in adjacent_bins
        ]
        return [-math.inf, -sys.float_info.max, *midpoints, math.inf]

    return Bucketizer(
        splitsArray=[compute_splits(i) for i in range(len(features))],
        inputCols=list(features),
        outputCols=[f"_bin_{i}" for i in range(len(features))],
        handleInvalid="keep",
    )


def collapse_to_weighted_rows(df: DataFrame, max_weight: int) -> DataFrame:
    """Collapse each group of duplicates into equally weighted rows of at most `max_weight`.

    `WEIGHT_COL` sums to the input row count.
    """
    n_weighted_rows = F.ceil(F.col("count") / max_weight)
    counts = df.groupBy(df.columns).count()
    exploded_df = counts.withColumn(
        "_bundle", F.explode(F.sequence(F.lit(1), n_weighted_rows))
    )
    return exploded_df.select(
        *df.columns, (F.col("count") / n_weighted_rows).alias(WEIGHT_COL)
    )
