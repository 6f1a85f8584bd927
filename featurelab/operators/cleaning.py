"""Row filters, deduplication and the cleaning rules for clicks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.functions.columns import all_of
from featurelab.functions.numeric import is_finite, is_positive
from featurelab.schemas import CLICK_KEY

# Click measures that must be strictly positive, and those that may also be zero.
POSITIVE_MEASURES = ("purchase_amt", "click_duration")
NON_NEGATIVE_MEASURES = ("page_views",)


def keep_positive(
    df: DataFrame, columns: Sequence[str] = POSITIVE_MEASURES
) -> DataFrame:
    """Keep rows where all `columns` are non-null, finite and greater than zero."""
    return df.filter(all_of(is_positive(F.col(name)) for name in columns))


def keep_non_negative(
    df: DataFrame, columns: Sequence[str] = NON_NEGATIVE_MEASURES
) -> DataFrame:
    """Keep rows where all `columns` are non-null and non-negative."""
    return df.filter(all_of(F.col(name) >= 0 for name in columns))


def keep_valid_measures(df: DataFrame) -> DataFrame:
    """Keep clicks or events whose three measures are valid, without deduplicating."""
    return keep_non_negative(keep_positive(df))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinity in any of `columns` (default: all columns)."""
    dtypes = dict(df.dtypes)
    checks = (
        (
            is_finite(F.col(name))
            if dtypes[name] in ("double", "float")
            else F.col(name).isNotNull()
        )
        for name in (df.columns if columns is None else columns)
    )
    return df.filter(all_of(checks))


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None
) -> DataFrame:
    """Keep the first row per key by `order_by` (default: non-key columns ascending, nulls last).

    Spark also applies the per-key limit before the shuffle, so a heavily duplicated key sends
    only one row per input partition to its task.
    """
    order_by = order_by or [
        F.asc_nulls_last(name) for name in df.columns if name not in keys
    ]
    if not order_by:
        return df.distinct()
    # Leading with the key hash lets the sort resolve most comparisons on its 8-byte prefix.
    key_window = Window.partitionBy("_key_hash", *keys).orderBy(*order_by)
    return (
        df.withColumn("_key_hash", F.xxhash64(*keys))
        .withColumn("_position", F.row_number().over(key_window))
        .filter(F.col("_position") == 1)
        .drop("_key_hash", "_position")
    )


def distinct_rows(df: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on all columns except `id_cols`, keeping the row with the lowest ids."""
    if not id_cols:
        return df.distinct()
    value_cols = [name for name in df.columns if name not in id_cols]
    if len(id_cols) == 1:
        return (
            df.groupBy(value_cols)
            .agg(F.min(id_cols[0]).alias(id_cols[0]))
            .select(df.columns)
        )
    return dedupe_by_key(df, value_cols, [F.asc_nulls_last(name) for name in id_cols])


def clean(clicks: DataFrame) -> DataFrame:
    """Keep clicks with positive measures, deduplicate by key, then require non-negative views.

    The order matters: a key is dropped entirely if its deduplicated row has invalid page views.
    """
    return keep_non_negative(dedupe_by_key(keep_positive(clicks), CLICK_KEY))
