"""Seeded train and test splits that do not depend on row order or file layout."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.draws import DEFAULT_SEED, percent_bucket

SPLIT_COL = "split_name"
TRAIN = "train"
TEST = "test"
FOLD_COL = "fold"

_BITS_PER_PASS = 12


def split_by_key(
    df: DataFrame, key: Column, test_percent: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `split_name`. Each key's split is stable as the data grows; null keys go to train."""
    is_test = percent_bucket(key, seed) < test_percent
    return df.withColumn(SPLIT_COL, F.when(is_test, TEST).otherwise(TRAIN))


def assign_folds(
    df: DataFrame, key: Column, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `fold`. With five folds, fold 0 matches the default test set of `split_by_key`."""
    return df.withColumn(
        FOLD_COL, (percent_bucket(key, seed) * n_folds / 100).cast("int")
    )


def split_exactly(
    df: DataFrame, key: str, test_percent: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `split_name` and the test set size `n_test`: exactly `test_percent` of rows, rounded up.

    `key` must be a unique integer. Its 64-bit hash is then unique too, and the test rows are
    those with the lowest hashes. Only histograms are shuffled, never the rows.
    """
    key_hash = F.xxhash64(F.lit(seed), F.col(key).cast("bigint"))
    n_test = math.ceil(Fraction(df.count() * test_percent, 100))
    is_test = (
        key_hash <= _find_nth_smallest(df, key_hash, n_test) if n_test else F.lit(False)
    )
    return df.withColumns(
        {
            SPLIT_COL: F.when(is_test, TEST).otherwise(TRAIN),
            "n_test": F.lit(n_test).cast("bigint"),
        }
    )


def _find_nth_smallest(df: DataFrame, value: Column, rank: int) -> int:
    """Find the `rank`-th smallest bigint (1-based) by radix select, with up to 4096 buckets per pass."""
    candidates_df = df.select(value.alias("value"))
    shift = 64
    while True:
        shift = max(shift - _BITS_PER_PASS, 0)
        histogram_df = candidates_df.groupBy(F.shiftright("value", shift)).agg(
            F.count("*"), F.min("value"), F.max("value")
        )
        for _, bucket_size, low, high in sorted(histogram_df.collect()):
            if rank <= bucket_size:
                break
            rank -= bucket_size
        if rank == bucket_size or low == high:
            return high
        candidates_df = candidates_df.filter(F.col("value").between(low, high))
