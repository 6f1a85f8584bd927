"""Exact and approximate profiles of the raw click log, for planning and validating a run."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.columns import all_of
from featurelab.functions.numeric import is_positive
from featurelab.functions.times import calendar_features
from featurelab.operators.cleaning import keep_valid_measures
from featurelab.operators.profiling import profile_key_skew, preview, profile_numbers
from featurelab.operators.sketches import (
    estimate_distinct_counts,
    find_heavy_hitters,
    estimate_quantiles,
)
from featurelab.operators.summaries import (
    AggregationSpec,
    count_of,
    max_of,
    salted_aggregate,
    sum_of,
)
from featurelab.schemas import CLICK_SCHEMA, CLICK_CATEGORIES, CLICK_MEASURES
from featurelab.sources.tables import load_table, read_parquet, table_path

logger = logging.getLogger(__name__)

HOT_KEY_SHARE = 0.005
REPORTED_PERCENTILES = (1, 25, 50, 75, 99)


def inspect_click_folder(spark: SparkSession, path: str) -> DataFrame:
    """Log a click dataset's schema and return its five earliest rows with `total_rows`."""
    clicks = read_parquet(spark, path, CLICK_SCHEMA)
    total_rows = clicks.count()
    logger.info("%s holds %d rows of\n%s", path, total_rows, clicks.schema.treeString())
    earliest_clicks = preview(clicks, order_by=["click_ts"])
    return earliest_clicks.withColumn("total_rows", F.lit(total_rows).cast("bigint"))


def preview_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click log's row count and a deterministic five-row preview as a pre-run check."""
    return inspect_click_folder(spark, table_path(data_dir, "click_log"))


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw measures: ranges, moments and counts of values that cleaning would reject."""
    return profile_numbers(load_table(spark, data_dir, "click_log"), CLICK_MEASURES)


def calendar_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and calendar column mismatches by UTC month, weekday and hour of `click_ts`."""
    derived_cols = calendar_features(F.col("click_ts"))
    is_consistent = all_of(
        F.col(name).eqNullSafe(value) for name, value in derived_cols.items()
    )
    group_cols = [
        derived_cols[f"click_{part}"].alias(f"utc_{part}")
        for part in ("month", "weekday", "hour")
    ]
    return (
        load_table(spark, data_dir, "click_log")
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~is_consistent).alias("n_mismatched"),
        )
    )


def key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value's share of rows per grouping key, flagging shares above 50% as skewed."""
    clicks = load_table(spark, data_dir, "click_log")
    return profile_key_skew(clicks, ["user_id", "product_id", *CLICK_CATEGORIES])


def hot_key_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-category aggregates, using salting to preserve parallelism under skew."""
    clicks = load_table(spark, data_dir, "click_log")
    group_cols = ["product_category"]
    valid_amount = F.when(is_positive(F.col("purchase_amt")), F.col("purchase_amt"))
    measures = {
        "n_rows": count_of(),
        "click_count": count_of("click_ts"),
        "total_views": sum_of(F.greatest("page_views", F.lit(0))),
        "spend": sum_of(valid_amount),
        "n_purchases": count_of(valid_amount),
        "max_purchase": max_of(valid_amount),
    }
    distinct_cols = {"n_users": "user_id", "n_products": "product_id"}
    return salted_aggregate(
        clicks, AggregationSpec(group_cols, measures), distinct_cols
    ).select(
        *group_cols,
        "n_rows",
        "click_count",
        "n_users",
        "n_products",
        "total_views",
        F.try_divide("spend", "n_purchases").alias("avg_purchase"),
        "max_purchase",
    )


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and products per category, by month and overall.

    Use these estimates to size feature tables and partitions without shuffling every ID.
    """
    distinct_cols = {"approx_users": "user_id", "approx_products": "product_id"}
    clicks = load_table(spark, data_dir, "click_log")
    return estimate_distinct_counts(
        clicks, "product_category", "click_month", distinct_cols
    ).select(
        "product_category",
        F.col("all_periods").alias("all_months"),
        "click_month",
        "n_rows",
        *distinct_cols,
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and products with at least 0.5% of the rows, without counting every key."""
    clicks = load_table(spark, data_dir, "click_log")
    heavy_hitters = find_heavy_hitters(clicks, ["user_id", "product_id"], HOT_KEY_SHARE)
    return heavy_hitters.withColumnRenamed("n_rows", "approx_rows")


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's quantiles per category to show how outliers affect scaling."""
    clicks = keep_valid_measures(load_table(spark, data_dir, "click_log"))
    return estimate_quantiles(
        clicks, "product_category", CLICK_MEASURES, REPORTED_PERCENTILES
    )
