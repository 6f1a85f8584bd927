"""Click log cleaning job and data quality reports on the removed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.columns import alias_columns
from featurelab.functions.numeric import round_half_even
from featurelab.operators.cleaning import clean, dedupe_by_key, keep_positive
from featurelab.schemas import CLICK_SCHEMA, CLICK_KEY
from featurelab.sources import files
from featurelab.sources.tables import (
    load_table,
    read_parquet,
    table_path,
    write_parquet,
)
from featurelab.sources.workspace import new_scratch_path


def clean_columns(clicks_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `clean(clicks_df).select(columns)`, pruning columns first to reduce shuffle size.

    Deduplication keeps the first row per key, sorted by the columns in schema order, so columns
    after the last required one cannot affect the result.
    """
    last_required_index = max(
        CLICK_SCHEMA.names.index(name) for name in (*columns, "purchase_amt")
    )
    return clean(
        clicks_df.select(CLICK_SCHEMA.names[: last_required_index + 1])
    ).select(*columns)


def load_cleaned_clicks(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = tuple(CLICK_SCHEMA.names),
) -> DataFrame:
    """Load and clean the click log in `data_dir`, returning the given columns."""
    return clean_columns(load_table(spark, data_dir, "click_log"), columns)


def run_cleaning_job(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Clean raw clicks, overwrite `output_path` and return the written table."""
    files.require_no_path_overlap(spark, input_path, output_path)
    return write_parquet(
        clean(read_parquet(spark, input_path, CLICK_SCHEMA)), output_path
    )


def clean_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned clicks: positive measures, one row per click key, no negative views."""
    return run_cleaning_job(
        spark, table_path(data_dir, "click_log"), new_scratch_path(spark, "cleaned")
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many raw clicks each cleaning rule removes and how many remain."""
    raw_df = load_table(spark, data_dir, "click_log")
    positive_df = keep_positive(raw_df).select(
        *CLICK_KEY, "click_duration", "page_views"
    )
    n_raw, n_positive = (
        F.lit(df.count()).cast("bigint") for df in (raw_df, positive_df)
    )
    n_deduped = F.count("*")
    n_clean = F.count_if(F.col("page_views") >= 0)
    metrics = {
        "raw_rows": n_raw,
        "removed_not_positive": n_raw - n_positive,
        "removed_duplicate": n_positive - n_deduped,
        "removed_bad_views": n_deduped - n_clean,
        "clean_rows": n_clean,
        "removed_rows": n_raw - n_clean,
        "removed_pct": round_half_even(F.try_divide(100 * (n_raw - n_clean), n_raw), 2),
    }
    return dedupe_by_key(positive_df, CLICK_KEY).agg(*alias_columns(metrics))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate click keys and show where the choice of retained row affects the cleaned data.

    `n_variants` is 1 for exact duplicates. If `mixed_views` is true, the retained row determines
    whether the click passes the page views filter.
    """
    variants_df = (
        keep_positive(load_table(spark, data_dir, "click_log"))
        .groupBy(CLICK_SCHEMA.names)
        .count()
    )
    has_valid_views = F.coalesce(F.col("page_views") >= 0, F.lit(False))
    metrics = {
        "n_rows": F.sum("count"),
        "n_variants": F.count("*"),
        "min_purchase": F.min("purchase_amt"),
        "max_purchase": F.max("purchase_amt"),
        "mixed_views": F.some(has_valid_views) & ~F.every(has_valid_views),
    }
    return (
        variants_df.groupBy(*CLICK_KEY)
        .agg(*alias_columns(metrics))
        .filter(F.col("n_rows") > 1)
    )
