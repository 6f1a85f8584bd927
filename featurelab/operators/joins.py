"""Null-safe lookup joins with salting for hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from featurelab.operators.skew import HotKeys, find_hot_keys, row_salt
from featurelab.schemas import BIGINT, schema_of
from featurelab.sources.tables import create_small_dataframe, write_parquet

BROADCAST_LIMIT_SETTING = "spark.featurelab.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 2**20

_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured, uncompressed size of `df` is within the broadcast limit."""
    variable_width_cols = [
        f.name for f in df.schema if not isinstance(f.dataType, _FIXED_WIDTH)
    ]
    lengths = [
        F.sum(F.octet_length(F.col(name).cast("string")))
        for name in variable_width_cols
    ]
    n_rows, *text_bytes = df.agg(F.count("*"), *lengths).first()
    size_bytes = n_rows * 8 * (len(df.columns) + 1) + sum(filter(None, text_bytes))
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return size_bytes <= int(limit)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if `df` is within the limit, and a sort-merge join otherwise."""
    return F.broadcast(df) if fits_broadcast(df) else _hint_shuffle_join(df)


def _hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, as Spark's estimate from compressed file size can be far too low."""
    return df.hint("merge")


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per key; `is_small` marks it as safe to broadcast."""

    table: DataFrame
    keys: Sequence[str]
    is_small: bool

    @classmethod
    def measured(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup from a materialized table, measuring its size once for all joins."""
        return cls(table, keys, fits_broadcast(table))


def prune_lookups(lookups: Sequence[Lookup], batch: DataFrame) -> list[Lookup]:
    """Prune large lookups to the keys in a small, cached batch to avoid shuffling unused rows.

    The batch's range for each leading key is pushed down to the scan, which enables file skipping
    for tables written by `write_lookup`.
    """
    keys = sorted(
        {key for lookup in lookups if not lookup.is_small for key in lookup.keys}
    )
    if not (keys and fits_broadcast(batch.select(keys))):
        return list(lookups)
    bounds_df = batch.agg(*[F.array(F.min(key), F.max(key)).alias(key) for key in keys])
    [bounds] = bounds_df.toArrow().to_pylist()

    def prune(lookup: Lookup) -> Lookup:
        key_col = F.col(lookup.keys[0])
        batch_keys = F.broadcast(batch.select(*lookup.keys))
        in_range = lookup.table.filter(
            key_col.isNull() | key_col.between(*bounds[lookup.keys[0]])
        )
        return replace(
            lookup, table=join_null_safe(in_range, batch_keys, lookup.keys, "left_semi")
        )

    return [lookup if lookup.is_small else prune(lookup) for lookup in lookups]


def write_lookup(df: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """Write a lookup table sorted by key so that key range scans can skip files."""
    return write_parquet(df.orderBy(*keys), path)


def join_lookups(
    df: DataFrame, *lookups: Lookup, key_source: DataFrame | None = None
) -> DataFrame:
    """Left-join each lookup to `df`; unmatched rows get nulls.

    Small lookups are broadcast. Large ones use a shuffle join with hot keys salted. Hot keys are
    detected in `key_source` if given, a table with the same keys that is cheaper to scan than `df`.
    """
    large_lookups = [lookup for lookup in lookups if not lookup.is_small]
    source_df = df if key_source is None else key_source
    hot_keys_per_lookup = find_hot_keys(
        source_df, *[lookup.keys for lookup in large_lookups]
    )
    # Compute all salts up front. A salt depends on every column, so computing it between two
    # shuffles would prevent column pruning in the first.
    salts = []
    for index, hot_keys in enumerate(hot_keys_per_lookup):
        salts.append((f"_salt_{index}", hot_keys))
        if hot_keys:
            df = _with_salt(
                df, f"_salt_{index}", hot_keys, row_salt(df, _n_salt_buckets())
            )
    for lookup in lookups:
        if lookup.is_small:
            df = join_null_safe(df, F.broadcast(lookup.table), lookup.keys)
        else:
            df = _salted_join(df, lookup, *salts.pop(0))
    return df


def _salted_join(
    df: DataFrame, lookup: Lookup, salt_col: str, hot_keys: HotKeys
) -> DataFrame:
    """Join on the keys and `salt_col`, replicating each hot key's lookup row per salt bucket."""
    if not hot_keys:
        return join_null_safe(df, _hint_shuffle_join(lookup.table), lookup.keys)
    replicated = _with_salt(
        lookup.table,
        salt_col,
        hot_keys,
        F.explode(F.sequence(F.lit(0), _n_salt_buckets() - 1)),
    )
    return join_null_safe(
        df, _hint_shuffle_join(replicated), [*lookup.keys, salt_col]
    ).drop(salt_col)


def _with_salt(df: DataFrame, name: str, hot_keys: HotKeys, salt: Column) -> DataFrame:
    """Add the `salt` expression as a column; it may use `_n_salt_buckets` for the row's key."""
    entries = [
        {"_hash": key_hash, "_pieces": count}
        for key_hash, count in hot_keys.pieces.items()
    ]
    bucket_counts = create_small_dataframe(
        df.sparkSession, entries, schema_of(_hash=BIGINT, _pieces=BIGINT)
    )
    hashed = df.withColumn("_hash", F.xxhash64(*hot_keys.keys))
    return hashed.join(F.broadcast(bucket_counts), "_hash", "left").select(
        *df.columns, salt.alias(name)
    )


def _n_salt_buckets() -> Column:
    return F.coalesce("_pieces", F.lit(1))
