"""Helpers for aliasing, combining and adding columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all pass."""
    return F.coalesce(
        *[F.when(passed, None).otherwise(name) for name, passed in checks.items()]
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but avoid re-evaluating an expensive expression.

    The optimizer inlines a projected expression into every filter that references it. It does
    not inline generator output, so the value is passed through a one-element `explode`.
    """
    # Subexpression elimination applies to the projection but not the generator, so project first.
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))
