"""Generate seeded synthetic click tables for testing the other jobs."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.draws import DEFAULT_SEED
from featurelab.operators.partitioning import DEFAULT_PARTITIONS
from featurelab.sources.synthetic import CATEGORIES, synthetic_clicks
from featurelab.sources.tables import load_table, write_parquet
from featurelab.sources.workspace import new_scratch_path

logger = logging.getLogger(__name__)

# About 128 MB of Parquet.
_ROWS_PER_FILE = 6_000_000


def run_generation_job(
    spark: SparkSession,
    output_path: str,
    n_rows: int,
    n_partitions: int = DEFAULT_PARTITIONS,
    skew_ratio: float = 0.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Overwrite `output_path` with synthetic clicks, log a summary, and return the table."""
    clicks = synthetic_clicks(spark, n_rows, n_partitions, skew_ratio, seed)
    written_df = write_parquet(clicks, output_path)
    if logger.isEnabledFor(logging.INFO):
        preview = "\n".join(str(row) for row in written_df.take(5))
        logger.info(
            "wrote %d rows of\n%s%s",
            written_df.count(),
            written_df.schema.treeString(),
            preview,
        )
    return written_df


def generate_clicks(
    spark: SparkSession, data_dir: str, skew_ratio: float = 0.0
) -> DataFrame:
    """Write a seeded click table with the same row count as the click log."""
    n_rows = load_table(spark, data_dir, "click_log").count()
    n_partitions = max(DEFAULT_PARTITIONS, math.ceil(n_rows / _ROWS_PER_FILE))
    output_path = new_scratch_path(spark, "generated-clicks")
    return run_generation_job(spark, output_path, n_rows, n_partitions, skew_ratio)


def generate_skewed_clicks(
    spark: SparkSession, data_dir: str, skew_ratio: float = 0.9
) -> DataFrame:
    """Write a seeded click table skewed to one category and return the category distribution."""
    counts = generate_clicks(spark, data_dir, skew_ratio).agg(
        F.count("*").alias("total_rows"),
        *[
            F.count_if(F.col("product_category") == name).alias(name)
            for name in CATEGORIES
        ],
    )
    return counts.unpivot(
        "total_rows", list(CATEGORIES), "product_category", "n_rows"
    ).select(
        "product_category",
        "n_rows",
        "total_rows",
        F.try_divide("n_rows", "total_rows").alias("share"),
    )
