"""Apply the quality gate to training runs and compare them by their logged metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.models.runs import COMPLETED
from featurelab.operators.gate import THRESHOLDS, apply_gate, with_logged_metrics
from featurelab.sources.tables import load_table


def _apply_gate_to_runs(
    spark: SparkSession, data_dir: str, thresholds: Mapping[str, float] = THRESHOLDS
) -> DataFrame:
    runs = load_table(spark, data_dir, "training_runs")
    metrics = load_table(spark, data_dir, "run_metrics")
    return apply_gate(with_logged_metrics(runs, metrics, thresholds), thresholds)


def get_gate_failures(
    spark: SparkSession,
    data_dir: str,
    run_id: int,
    thresholds: Mapping[str, float] = THRESHOLDS,
) -> list[str]:
    """Return a message with the value and threshold for each of a run's failed metrics."""
    run = (
        _apply_gate_to_runs(spark, data_dir, thresholds)
        .filter(F.col("run_id") == run_id)
        .first()
    )
    if run is None:
        raise LookupError(f"unknown run id {run_id}")
    failed_metrics = filter(None, run.failures.split(","))
    return [
        f"{name} is {run[name]}, below {thresholds[name]}" for name in failed_metrics
    ]


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every run's logged metrics against the thresholds and list each failure.

    The latest logged value of each metric is used. Missing or non-finite values count as 0, so a
    crashed run fails the gate.
    """
    return _apply_gate_to_runs(spark, data_dir).select(
        "run_id", *THRESHOLDS, "passed", "failures"
    )


def compare_logged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed runs' metrics and pass counts by regularization strength and solver."""
    completed_runs = _apply_gate_to_runs(spark, data_dir).filter(
        F.col("run_status") == COMPLETED
    )
    return completed_runs.groupBy("reg_c", "solver").agg(
        F.count("*").alias("n_runs"),
        F.count_if("passed").alias("n_passed"),
        *[F.avg(name).alias(f"avg_{name}") for name in THRESHOLDS],
        F.max("accuracy").alias("best_accuracy"),
    )


def best_run_per_data_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best passing run for each data version as the model registry candidate.

    Runs are ranked by accuracy, then macro F1, then AUC. If no run passes, the run columns are
    null.
    """
    # Bitwise NOT reverses the sort order, so ties resolve to the lowest run ID.
    sort_key = F.when(F.col("passed"), F.struct(*THRESHOLDS, F.bitwise_not("run_id")))
    best_run = F.max_by(
        F.struct("run_id", "reg_c", "solver", *THRESHOLDS), sort_key
    ).alias("best")
    return (
        _apply_gate_to_runs(spark, data_dir)
        .filter(F.col("data_version").isNotNull())
        .groupBy("data_version")
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if("passed").alias("n_passed"),
            best_run,
        )
        .select("data_version", "n_runs", "n_passed", "best.*")
    )
