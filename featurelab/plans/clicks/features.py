"""The 18-column click feature table, its lookup tables and point-in-time features."""

import logging
import time
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.functions.columns import alias_columns
from featurelab.functions.numeric import interaction, smoothed_ratio
from featurelab.operators.encoding import ordinal_encode
from featurelab.operators.groups import Grouping, Transform, add_group_features
from featurelab.operators.joins import Lookup, join_lookups, fits_broadcast
from featurelab.operators.ordered import SumSpec, totals_before
from featurelab.operators.partitioning import (
    DEFAULT_PARTITIONS,
    PARTITION_COL,
    partition_by_key,
)
from featurelab.operators.scaling import Range, minmax_scale
from featurelab.operators.skew import find_hot_keys
from featurelab.operators.summaries import AggregationSpec, count_of, max_of, min_of
from featurelab.plans.clicks.cleaning import clean_columns, load_cleaned_clicks
from featurelab.schemas import CLICK_SCHEMA, CLICK_CATEGORIES, CLICK_KEY, CLICK_MEASURES
from featurelab.session import SHUFFLE_PARTITIONS_CONF, task_sizing_for
from featurelab.sources import files
from featurelab.sources.tables import (
    validate_partition_count,
    read_parquet,
    table_path,
    write_parquet,
)
from featurelab.sources.workspace import new_scratch_path, stage

logger = logging.getLogger(__name__)

FEATURE_INPUTS = (*CLICK_KEY, *CLICK_MEASURES, *CLICK_CATEGORIES, "click_month")

# The feature table's columns, in output order.
FEATURE_COLUMNS = (
    "user_id",
    "product_id",
    "device_type_idx",
    "product_category_idx",
    "click_duration_norm",
    "page_views_norm",
    "purchase_amt_norm",
    "user_total_views",
    "user_avg_purchase",
    "user_click_count",
    "user_month_views",
    "user_month_purchase",
    "product_avg_purchase",
    "product_click_count",
    "category_click_count",
    "device_cat_click_count",
    "click_views_product",
    "purchase_views_ratio",
)


def user_grouping() -> Grouping:
    """Define per-user views, mean spend and click count. The count excludes null timestamps."""
    aggregates = {
        "user_total_views": F.sum("page_views"),
        "user_avg_purchase": F.avg("purchase_amt"),
        "user_click_count": F.count("click_ts"),
    }
    return Grouping(["user_id"], aggregates)


def user_month_grouping() -> Grouping:
    """Define views and mean spend per user and month of the year, across all years."""
    aggregates = {
        "user_month_views": F.sum("page_views"),
        "user_month_purchase": F.avg("purchase_amt"),
    }
    return Grouping(["user_id", "click_month"], aggregates)


def product_grouping() -> Grouping:
    """Define per-product mean purchase amount and click count."""
    aggregates = {
        "product_avg_purchase": F.avg("purchase_amt"),
        "product_click_count": F.count("click_ts"),
    }
    return Grouping(["product_id"], aggregates)


def with_interactions(clicks_df: DataFrame) -> DataFrame:
    """Add the two row-level interaction features."""
    views = F.col("page_views")
    return clicks_df.withColumns(
        {
            "click_views_product": interaction(F.col("click_duration"), views),
            "purchase_views_ratio": smoothed_ratio(F.col("purchase_amt"), views),
        }
    )


def _build_category_lookup(pair_counts_df: DataFrame) -> Lookup:
    """Build a lookup from materialized device-category click counts, adding per-category totals."""
    pair_counts_df = pair_counts_df.select(*CLICK_CATEGORIES, "device_cat_click_count")
    aggregates = {"category_click_count": F.sum("device_cat_click_count")}
    category_grouping = Grouping(["product_category"], aggregates)
    # Derived tables have no more rows than the pair counts, so one broadcast size check is enough.
    can_broadcast = fits_broadcast(pair_counts_df)
    category_lookup = Lookup(
        category_grouping.table(pair_counts_df), category_grouping.keys, can_broadcast
    )
    return Lookup(
        join_lookups(pair_counts_df, category_lookup), CLICK_CATEGORIES, can_broadcast
    )


def _compute_global_stats(clicks_df: DataFrame) -> tuple[Lookup, dict[str, Range], int]:
    """Compute category counts and codes, scaling ranges and row count in one pass over cleaned clicks.

    Devices and categories are heavily skewed, so they are pre-aggregated before any shuffle.
    """
    measures = {
        "device_cat_click_count": count_of("click_ts"),
        "n_rows": count_of(),
        **{f"min_{name}": min_of(name) for name in CLICK_MEASURES},
        **{f"max_{name}": max_of(name) for name in CLICK_MEASURES},
    }
    pair_stats_df = stage(AggregationSpec(CLICK_CATEGORIES, measures).of(clicks_df))
    global_stats = AggregationSpec([], measures).merge(pair_stats_df).first()
    ranges = {
        name: (global_stats[f"min_{name}"], global_stats[f"max_{name}"])
        for name in CLICK_MEASURES
    }
    category_lookup = _build_category_lookup(pair_stats_df)
    encoded_df = ordinal_encode(
        category_lookup.table, CLICK_CATEGORIES, pair_stats_df, category_lookup.is_small
    )
    if not category_lookup.is_small:
        encoded_df = stage(encoded_df)
    return replace(category_lookup, table=encoded_df), ranges, global_stats.n_rows or 0


class FeatureTable(NamedTuple):
    """The feature DataFrame with the raw and cleaned input row counts."""

    rows: DataFrame
    n_raw: int
    n_clean: int


def _clean_inputs(raw_df: DataFrame) -> DataFrame:
    return clean_columns(raw_df, FEATURE_INPUTS)


def build_features(
    raw_df: DataFrame, clean_fn: Transform = _clean_inputs
) -> FeatureTable:
    """Build features from materialized raw clicks: one row per cleaned click, minus exact duplicates.

    Each click is shuffled twice: by product for cleaning and the product features, then by user
    for the user features and the final distinct. All other values are added as literals or through
    size-checked lookups. Call this and write the result inside `task_sizing_for(raw_df)`;
    otherwise a large table spills on every sort.

    A custom `clean_fn` must operate per click key and return the `FEATURE_INPUTS` of valid clicks.
    """
    n_raw = raw_df.count()
    hot_users, hot_products = find_hot_keys(
        raw_df, ["user_id"], ["product_id"], n_rows=n_raw
    )
    cleaned_df = add_group_features(
        raw_df, product_grouping(), hot=hot_products, before=clean_fn
    )
    # Timestamps are only counted from here on, and would be the largest column to stage and shuffle.
    cleaned_df = cleaned_df.withColumn(
        "click_ts", F.when(F.col("click_ts").isNotNull(), True)
    )
    clicks_df, hot_users = hot_users.stage_apart(cleaned_df)
    category_lookup, ranges, n_clean = _compute_global_stats(clicks_df)

    def finalize_features(df: DataFrame) -> DataFrame:
        encoded_df = minmax_scale(
            join_lookups(df, category_lookup, key_source=clicks_df), ranges
        )
        return with_interactions(encoded_df).select(*FEATURE_COLUMNS).distinct()

    features_df = add_group_features(
        clicks_df,
        user_grouping(),
        user_month_grouping(),
        hot=hot_users,
        after=finalize_features,
    )
    return FeatureTable(features_df, n_raw, n_clean)


def write_features(
    df: DataFrame, path: str, n_partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Overwrite `path`, keeping each user's features in one partition, and return the written table."""
    return write_parquet(
        partition_by_key(df, n_partitions), path, [PARTITION_COL]
    ).drop(PARTITION_COL)


@dataclass(frozen=True)
class FeatureJobReport:
    """Metrics for one run of the feature job."""

    raw_rows: int
    kept_rows: int
    removed_rows: int
    removed_pct: float
    output_rows: int
    runtime_seconds: float
    rows_per_second: float
    n_partitions: int
    shuffle_partitions: int
    parallelism: int
    finished_at: str


def run_feature_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    metrics_path: str,
    n_partitions: int = DEFAULT_PARTITIONS,
) -> tuple[DataFrame, FeatureJobReport]:
    """Clean raw clicks, write their features and record the run metrics as JSON.

    `output_path` is overwritten, with each user's rows in one of `n_partitions` partitions.
    """
    start_time = time.monotonic()
    validate_partition_count(n_partitions)
    files.require_no_path_overlap(spark, input_path, output_path)
    raw_df = read_parquet(spark, input_path, CLICK_SCHEMA)
    with task_sizing_for(raw_df):
        features_df, n_raw, n_clean = build_features(raw_df)
        n_removed = n_raw - n_clean
        removed_pct = float(round(Fraction(100 * n_removed, n_raw), 2))
        logger.info(
            "kept %d clicks, removed %d (%.2f%%)", n_clean, n_removed, removed_pct
        )

        output_df = write_features(features_df, output_path, n_partitions)
        shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))
    n_output = output_df.count()
    runtime = time.monotonic() - start_time
    report = FeatureJobReport(
        raw_rows=n_raw,
        kept_rows=n_clean,
        removed_rows=n_removed,
        removed_pct=removed_pct,
        output_rows=n_output,
        runtime_seconds=round(runtime, 2),
        rows_per_second=round(n_output / runtime, 2),
        n_partitions=n_partitions,
        shuffle_partitions=shuffle_partitions,
        parallelism=spark.sparkContext.defaultParallelism,
        finished_at=datetime.now(UTC).isoformat(timespec="seconds"),
    )
    files.write_json(spark, metrics_path, asdict(report))
    return output_df, report


def click_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job on the click log and return the 18-column table it wrote."""
    output_dir = new_scratch_path(spark, "click-features")
    input_path = table_path(data_dir, "click_log")
    return run_feature_job(
        spark, input_path, f"{output_dir}/features", f"{output_dir}/metrics.json"
    )[0]


def user_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of each user's activity and spend, by month of the year and overall."""
    keys, monthly_aggregates = user_month_grouping()
    monthly_df = (
        load_cleaned_clicks(spark, data_dir)
        .groupBy(*keys)
        .agg(
            *alias_columns(monthly_aggregates),
            F.sum("purchase_amt").alias("spend"),
            F.count("*").alias("n_rows"),
            F.count("click_ts").alias("n_clicks"),
        )
    )
    # The window is not skewed: after aggregation, each user has at most one row per month.
    user_window = Window.partitionBy("user_id")
    user_aggregates = {
        "user_total_views": F.sum("user_month_views").over(user_window),
        "user_avg_purchase": F.sum("spend").over(user_window)
        / F.sum("n_rows").over(user_window),
        "user_click_count": F.sum("n_clicks").over(user_window),
    }
    return monthly_df.select(
        *keys, *monthly_aggregates, *alias_columns(user_aggregates)
    )


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of each product's click count and mean purchase amount."""
    return product_grouping().table(
        load_cleaned_clicks(spark, data_dir, [*CLICK_KEY, "purchase_amt"])
    )


def category_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of click counts per device-category pair and per category."""
    clicks_df = load_cleaned_clicks(spark, data_dir, ["click_ts", *CLICK_CATEGORIES])
    pair_grouping = Grouping(
        CLICK_CATEGORIES, {"device_cat_click_count": F.count("click_ts")}
    )
    return _build_category_lookup(stage(pair_grouping.table(clicks_df))).table


def build_point_in_time_features(clicks_df: DataFrame) -> DataFrame:
    """Build features from strictly earlier clicks. Input must be cleaned, materialized and timestamped."""
    one, spend = F.lit(1), F.col("purchase_amt")
    user_sums = {
        "user_click_count": one,
        "user_total_views": F.col("page_views"),
        "user_spend": spend,
    }
    return totals_before(
        clicks_df,
        "click_ts",
        SumSpec(["product_category"], {"category_click_count": one}),
        SumSpec(["product_id"], {"product_click_count": one, "product_spend": spend}),
        SumSpec(["user_id"], user_sums),
    ).select(
        *CLICK_KEY,
        "user_click_count",
        "user_total_views",
        F.try_divide("user_spend", "user_click_count").alias("user_avg_purchase"),
        "product_click_count",
        F.try_divide("product_spend", "product_click_count").alias(
            "product_avg_purchase"
        ),
        "category_click_count",
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute group features as of just before each click, to prevent data leakage in training.

    Clicks with the same timestamp are excluded from each other's history. Without any history,
    counts and sums are 0 and means are null.
    """
    columns = [*CLICK_KEY, "page_views", "purchase_amt", "product_category"]
    timestamped_df = load_cleaned_clicks(spark, data_dir, columns).filter(
        F.col("click_ts").isNotNull()
    )
    return build_point_in_time_features(stage(timestamped_df))
