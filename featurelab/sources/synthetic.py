"""Seeded synthetic click data of any size, generated on the executors."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.columns import alias_columns
from featurelab.functions.draws import (
    DEFAULT_SEED,
    log_uniform,
    pick_category,
    uniform,
    uniform_int,
)
from featurelab.functions.times import calendar_features, epoch_to_timestamp
from featurelab.sources.tables import validate_partition_count

# Ranges of the generated values. Upper bounds are exclusive, and skew targets the first category.
USER_ID_RANGE = (1, 100_000)
PRODUCT_ID_RANGE = (1, 1_000_000)
PAGE_VIEWS_RANGE = (0, 15)
CLICK_TIME_RANGE = (
    datetime(2024, 1, 1, tzinfo=UTC),
    datetime(2024, 12, 31, tzinfo=UTC),
)
DURATION_SCALE_AND_SHIFT = (2.3, -1.0)
PURCHASE_SCALE_AND_SHIFT = (2.0, 1.0)
DEVICES = ("mobile", "pc", "tablet", "smart_tv")
CATEGORIES = ("electronics", "clothing", "home", "beauty", "food")


def synthetic_clicks(
    spark: SparkSession,
    n_rows: int,
    n_partitions: int,
    skew_ratio: float = 0.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate `n_rows` clicks in balanced partitions. The rows do not depend on `n_partitions`.

    A positive `skew_ratio` is the fraction of rows in the first category; the remaining rows are
    distributed uniformly across the other categories.
    """
    validate_partition_count(n_partitions)
    if n_rows < 0:
        raise ValueError(f"the row count cannot be negative, got {n_rows}")
    if not 0 <= skew_ratio <= 1:
        raise ValueError(f"the skew ratio must lie between 0 and 1, got {skew_ratio}")

    def draw_uniform(name: str) -> Column:
        return uniform(F.col("id"), seed, name)

    start, end = (bound.timestamp() for bound in CLICK_TIME_RANGE)
    is_first_category = draw_uniform("skew") < (skew_ratio or 1 / len(CATEGORIES))
    other_category = pick_category(draw_uniform("product_category"), CATEGORIES[1:])
    columns = {
        "user_id": uniform_int(draw_uniform("user_id"), *USER_ID_RANGE),
        "product_id": uniform_int(draw_uniform("product_id"), *PRODUCT_ID_RANGE),
        "click_ts": epoch_to_timestamp(
            start + draw_uniform("click_ts") * (end - start)
        ),
        "click_duration": log_uniform(
            draw_uniform("click_duration"), *DURATION_SCALE_AND_SHIFT
        ),
        "page_views": uniform_int(draw_uniform("page_views"), *PAGE_VIEWS_RANGE).cast(
            "int"
        ),
        "purchase_amt": log_uniform(
            draw_uniform("purchase_amt"), *PURCHASE_SCALE_AND_SHIFT
        ),
        "device_type": pick_category(draw_uniform("device_type"), DEVICES),
        "product_category": F.when(is_first_category, CATEGORIES[0]).otherwise(
            other_category
        ),
    }
    clicks = spark.range(0, n_rows, numPartitions=n_partitions).select(
        alias_columns(columns)
    )
    return clicks.withColumns(calendar_features(F.col("click_ts")))
