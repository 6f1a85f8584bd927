"""Exact data profiling: numeric ranges, key skew and drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.columns import alias_columns
from featurelab.functions.numeric import finite_or_null
from featurelab.operators.encoding import count_values
from featurelab.operators.scaling import Scaler, compute_column_stats


def preview(df: DataFrame, n_rows: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return a deterministic preview, sorted by `order_by` then the other columns, nulls last."""
    sort_cols = [*order_by, *[name for name in df.columns if name not in order_by]]
    return df.orderBy(*map(F.asc_nulls_last, sort_cols)).limit(n_rows)


def aggregate_per_column(
    df: DataFrame, column_aggs: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute the named aggregates of all columns in one pass, with one row per `column_name`."""
    entries = [
        F.struct(F.lit(name).alias("column_name"), *alias_columns(aggregates))
        for name, aggregates in column_aggs.items()
    ]
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def profile_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count missing, negative and zero values per column, with summary stats of finite values."""

    def build_aggregates(name: str) -> dict[str, Column]:
        value = finite_or_null(F.col(name).cast("double"))
        return {
            "n_rows": F.count("*"),
            "n_missing": F.count("*") - F.count(value),
            "n_negative": F.count_if(value < 0),
            "n_zero": F.count_if(value == 0),
            "spread": compute_column_stats(value),
        }

    profile = aggregate_per_column(
        df, {name: build_aggregates(name) for name in columns}
    )
    return profile.select("*", "spread.*").drop("spread")


def profile_key_skew(
    df: DataFrame, keys: Sequence[str], skew_threshold: float = 0.5
) -> DataFrame:
    """Compute each key value's row count and share, flagging shares above `skew_threshold`."""
    share = F.try_divide("n_rows", F.lit(df.count()))
    return count_values(df, keys).select(
        F.col("column_name").alias("key_name"),
        F.col("value_text").alias("key_value"),
        "n_rows",
        share.alias("share"),
        (share > skew_threshold).alias("is_skewed"),
    )


def compute_drift(scaler: Scaler, events: DataFrame) -> DataFrame:
    """Compute out-of-range counts and the mean shift in standard deviations per fitted column."""

    def build_aggregates(name: str) -> dict[str, Column]:
        min_value, max_value, mean, stddev = (
            F.lit(x).cast("double") for x in scaler.spreads[name]
        )
        return {
            "fit_min": min_value,
            "fit_max": max_value,
            "fit_mean": mean,
            "fit_sd": stddev,
            "n_events": F.count("*"),
            "event_mean": F.avg(name),
            "n_below": F.count_if(F.col(name) < min_value),
            "n_above": F.count_if(F.col(name) > max_value),
            "mean_shift": F.try_divide(F.avg(name) - mean, stddev),
        }

    return aggregate_per_column(
        events, {name: build_aggregates(name) for name in scaler.spreads}
    )
