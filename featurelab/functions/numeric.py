"""Numeric validation, parsing, and interaction and ratio features."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input.

    Spark orders NaN above infinity, so two comparisons suffice, and both push down to Parquet.
    """
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column) -> Column:
    """Return whether the value is finite and greater than zero, or null for null input."""
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double; return null unless the whole string is valid.

    Stricter than a cast, which also accepts spaces, `NaN`, `Infinity`, `1d` and `0x1p3`.
    """
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even, treating values within floating-point error of a midpoint as ties."""
    return F.bround(F.round(value, 13), decimals)


def interaction(left: Column, right: Column) -> Column:
    """Multiply two columns as doubles to avoid integer overflow."""
    return left.cast("double") * right


def smoothed_ratio(
    numerator: Column, denominator: Column, smoothing: float = 1.0
) -> Column:
    """Return `numerator / (denominator + smoothing)`, which is defined for a zero denominator."""
    return F.try_divide(numerator, denominator.cast("double") + smoothing)
