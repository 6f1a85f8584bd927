"""Ordinal encoding: map each distinct value to its index in ascending order, nulls first.

The dictionaries of all columns share one table. Integers are sorted numerically and stored as
decimal strings; strings are sorted by code point. No step needs a dictionary to fit on one machine.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from featurelab.operators.joins import (
    Lookup,
    join_lookups,
    fits_broadcast,
    join_null_safe,
)
from featurelab.operators.ordered import SumSpec, running_totals
from featurelab.schemas import BIGINT, STRING, schema_of
from featurelab.sources.workspace import stage

DICTIONARY_SCHEMA = schema_of(
    column_name=STRING, value_text=STRING, code=BIGINT, n_rows=BIGINT
)
DICTIONARY_KEY = ("column_name", "value_text")

_VALUE_ORDER = ("value_number", "value_text")


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n_rows` per `column_name` and `value_text`, with `value_number` for integers."""
    entries = []
    for index, name in enumerate(columns):
        is_integer = isinstance(df.schema[name].dataType, IntegralType)
        number, text = (
            (F.col(name), F.lit(None)) if is_integer else (F.lit(None), F.col(name))
        )
        entries.append(
            F.struct(
                F.lit(index).alias("position"),
                number.cast("bigint").alias("value_number"),
                text.cast("string").alias("text"),
            )
        )
    grouped = df.select(F.inline(F.array(*entries))).groupBy(
        "position", "value_number", "text"
    )
    return grouped.count().select(
        F.get(F.lit(list(columns)), F.col("position")).alias("column_name"),
        F.coalesce("text", F.col("value_number").cast("string")).alias("value_text"),
        "value_number",
        F.col("count").alias("n_rows"),
    )


def fit_codes(
    df: DataFrame, columns: Sequence[str], is_small: bool = False
) -> DataFrame:
    """Build the dictionaries for `columns`, with consecutive codes starting at 0.

    Set `is_small` only if `df` was measured to be small: a single task then numbers each column.
    """
    value_counts = count_values(df, columns)
    if not is_small:
        return _assign_codes(value_counts)
    row_number = F.row_number().over(
        Window.partitionBy("column_name").orderBy(*_VALUE_ORDER)
    )
    return value_counts.withColumn("code", row_number - 1).to(DICTIONARY_SCHEMA)


def fit_new_codes(
    dictionary: DataFrame, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return dictionary entries for unseen values, continuing from each column's highest code."""
    known_values = dictionary.select(*DICTIONARY_KEY)
    unseen = join_null_safe(
        count_values(df, columns), known_values, DICTIONARY_KEY, "left_anti"
    )
    # Safe to broadcast: one row per encoded column.
    next_codes = (
        dictionary.filter(F.col("column_name").isin(*columns))
        .groupBy("column_name")
        .agg((F.max("code") + 1).alias("next_code"))
    )
    return (
        _assign_codes(unseen)
        .join(F.broadcast(next_codes), "column_name", "left")
        .withColumn("code", F.col("code") + F.zeroifnull("next_code"))
        .select(*DICTIONARY_SCHEMA.names)
    )


def build_code_lookups(
    dictionary: DataFrame, df: DataFrame, columns: Sequence[str], is_small: bool
) -> list[Lookup]:
    """Build `<column>_idx` lookups with join keys typed as in `df`. Unseen values map to null."""
    lookups = []
    for name in columns:
        entries = dictionary.filter(F.col("column_name") == name).select(
            F.col("value_text").try_cast(df.schema[name].dataType).alias(name),
            F.col("code").cast("int").alias(f"{name}_idx"),
        )
        lookups.append(Lookup(entries, [name], is_small))
    return lookups


def ordinal_encode(
    df: DataFrame,
    columns: Sequence[str],
    fit_df: DataFrame | None = None,
    is_small: bool = False,
) -> DataFrame:
    """Fit ordinal codes on the materialized `df` and add them as `<column>_idx`.

    If given, `fit_df` is used for fitting instead: a materialized table with the same values that
    is cheaper to scan. `is_small` means it was measured to be within the broadcast limit.
    """
    fit_df = df if fit_df is None else fit_df
    dictionary = fit_codes(fit_df, columns, is_small)
    if not is_small:
        dictionary = stage(dictionary)
        is_small = fits_broadcast(dictionary)
    return join_lookups(
        df, *build_code_lookups(dictionary, df, columns, is_small), key_source=fit_df
    )


def _assign_codes(values: DataFrame) -> DataFrame:
    sort_key = F.struct(*_VALUE_ORDER)
    ranked = running_totals(
        stage(values), sort_key, SumSpec(["column_name"], {"rank": F.lit(1)})
    )
    return ranked.withColumn("code", F.col("rank") - 1).select(*DICTIONARY_SCHEMA.names)
