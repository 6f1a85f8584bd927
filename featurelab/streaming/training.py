"""Training metrics and feature statistics, updated incrementally from streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.operators.cleaning import drop_incomplete
from featurelab.operators.metrics import keep_valid_scores
from featurelab.operators.scaling import compute_column_stats
from featurelab.operators.splitting import SPLIT_COL, TEST
from featurelab.operators.summaries import AggregationSpec, count_of
from featurelab.operators.upserts import AggregateTable
from featurelab.schemas import FLOWER_MEASURES, LABEL_COL
from featurelab.sources.tables import stream_table
from featurelab.streaming.arrivals import deduplicate_stream
from featurelab.streaming.runner import StreamRun


def track_confusion(scores: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain each run's test-set confusion matrix in `confusion`; return it with accuracy."""
    test_scores = keep_valid_scores(scores.filter(F.col(SPLIT_COL) == TEST)).select(
        *_confusion_matrix_agg_spec().keys, "row_no"
    )
    run.accumulate(
        deduplicate_stream(test_scores), "confusion", _confusion_matrix_agg_spec()
    )
    return read_confusion(scores.sparkSession, run.output)


def read_confusion(spark: SparkSession, output: str) -> DataFrame:
    """Read the counts that `track_confusion` has written so far and add each run's accuracy."""
    counts = AggregateTable(
        spark, f"{output}/confusion", _confusion_matrix_agg_spec()
    ).read()
    # Window partitions are small: a run has one row per (label, prediction) pair.
    run_window = Window.partitionBy("run_id")
    n_correct = F.when(
        F.col(LABEL_COL) == F.col("prediction"), F.col("n_rows")
    ).otherwise(0)
    accuracy = F.sum(n_correct).over(run_window) / F.sum("n_rows").over(run_window)
    return counts.withColumn("run_accuracy", accuracy)


def _confusion_matrix_agg_spec() -> AggregationSpec:
    return AggregationSpec(["run_id", LABEL_COL, "prediction"], {"n_rows": count_of()})


def track_spreads(
    samples: DataFrame, run: StreamRun, columns: Sequence[str] = FLOWER_MEASURES
) -> DataFrame:
    """Maintain each column's count, min, max, mean and stddev over complete rows in `spreads`."""
    complete_rows = drop_incomplete(samples, [*columns, LABEL_COL])
    column_stats = (
        complete_rows.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_rows"),
            compute_column_stats(F.col("value")).alias("spread"),
        )
        .select("column_name", "n_rows", "spread.*")
    )
    return run.upsert(column_stats, "spreads", ["column_name"])


def stream_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix and accuracy from the stream of row-level scores."""
    run = StreamRun.in_workspace(spark, "confusion")
    return track_confusion(stream_table(spark, data_dir, "run_scores"), run)


def stream_scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the min-max and standard scaler statistics without rereading earlier samples."""
    run = StreamRun.in_workspace(spark, "spreads")
    return track_spreads(stream_table(spark, data_dir, "flower_samples"), run)
