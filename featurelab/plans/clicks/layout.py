"""Repartition the raw click log without modifying its rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators.partitioning import (
    DEFAULT_PARTITIONS,
    PARTITION_COL,
    cluster_by_key,
    rebalance,
)
from featurelab.operators.splitting import SPLIT_COL, split_by_key
from featurelab.session import fixed_file_splits
from featurelab.sources.tables import load_table, write_parquet
from featurelab.sources.workspace import new_scratch_path, stage


def write_by_user(
    clicks: DataFrame, path: str, n_partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Write clicks with each user's rows clustered in one partition and return the table."""
    return write_parquet(cluster_by_key(clicks, n_partitions), path, [PARTITION_COL])


def write_evenly(
    clicks: DataFrame, path: str, n_partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Write clicks to evenly sized partitions and return the table."""
    with fixed_file_splits(clicks.sparkSession):
        return write_parquet(rebalance(clicks, n_partitions), path, [PARTITION_COL])


def write_train_and_test(clicks: DataFrame, path: str) -> DataFrame:
    """Write clicks to train and test partitions, split by user, and return the table."""
    return write_parquet(split_by_key(clicks, F.col("user_id")), path, [SPLIT_COL])


def partition_clicks_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw clicks clustered by user and return each user's partition and totals."""
    written_df = write_by_user(
        load_table(spark, data_dir, "click_log"), new_scratch_path(spark, "by-user")
    )
    return written_df.groupBy("user_id", PARTITION_COL).agg(
        F.count("*").alias("n_rows"), F.sum("page_views").alias("total_views")
    )


def rebalance_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite raw clicks into evenly sized partitions and return each partition's row count."""
    written_df = write_evenly(
        load_table(spark, data_dir, "click_log"), new_scratch_path(spark, "rebalanced")
    )
    partition_stats = stage(
        written_df.groupBy(PARTITION_COL).agg(
            F.count("*").alias("n_rows"), F.sum("page_views").alias("views")
        )
    )
    partition_ids = spark.range(DEFAULT_PARTITIONS).select(
        F.col("id").cast("int").alias(PARTITION_COL)
    )
    return partition_ids.join(partition_stats, PARTITION_COL, "left").select(
        PARTITION_COL,
        F.zeroifnull("n_rows").alias("n_rows"),
        partition_stats.agg(F.zeroifnull(F.sum("n_rows"))).scalar().alias("total_rows"),
        partition_stats.agg(F.zeroifnull(F.sum("views"))).scalar().alias("total_views"),
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw clicks about 80/20 with no user overlap and return each user's split."""
    clicks = load_table(spark, data_dir, "click_log")
    written_df = write_train_and_test(clicks, new_scratch_path(spark, "train-test"))
    return written_df.groupBy("user_id", SPLIT_COL).agg(F.count("*").alias("n_rows"))
