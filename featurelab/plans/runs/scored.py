"""Compute metrics from row-level scores for runs pending evaluation."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators.gate import THRESHOLDS, apply_gate
from featurelab.operators.metrics import (
    round_metrics,
    binned_auc,
    class_metrics,
    evaluate,
    holdout_metrics,
    roc_points,
    keep_valid_scores,
)
from featurelab.operators.splitting import SPLIT_COL, TEST
from featurelab.operators.upserts import UpsertTable
from featurelab.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, schema_of
from featurelab.sources.tables import load_table
from featurelab.sources.workspace import new_scratch_path, stage

RUN_KEY = ("run_id",)
GATE_RESULT_SCHEMA = schema_of(
    run_id=BIGINT,
    metric_name=STRING,
    metric_value=DOUBLE,
    threshold=DOUBLE,
    metric_passed=BOOLEAN,
    run_passed=BOOLEAN,
)


def _deduplicate_scores(scores: DataFrame) -> DataFrame:
    return keep_valid_scores(scores).distinct().drop("row_no")


def _select_test_scores(scores: DataFrame) -> DataFrame:
    return _deduplicate_scores(scores.filter(F.col(SPLIT_COL) == TEST).drop(SPLIT_COL))


def evaluate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro F1, exact one-vs-rest AUC and training loss for every run.

    Duplicate rows are counted once. Rows without a known class or without three finite scores are
    excluded.
    """
    return evaluate(
        stage(_deduplicate_scores(load_table(spark, data_dir, "run_scores"))), RUN_KEY
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class test metrics to show which class fails the quality gate."""
    scores = stage(_select_test_scores(load_table(spark, data_dir, "run_scores")))
    return class_metrics(scores, RUN_KEY).drop("is_scored")


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve per run and class, for choosing a decision threshold."""
    return roc_points(
        _select_test_scores(load_table(spark, data_dir, "run_scores")), RUN_KEY
    )


def approx_class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's per-class AUC from a histogram to avoid sorting all scores."""
    scores = load_table(spark, data_dir, "run_scores")
    in_range = (F.array_min("class_scores") >= 0) & (F.array_max("class_scores") <= 1)
    return binned_auc(_select_test_scores(scores.filter(in_range)), RUN_KEY)


def upsert_gate_results(scores: DataFrame, path: str) -> DataFrame:
    """Evaluate every run in `scores`, upsert the quality gate results, and return the table."""
    metrics = round_metrics(
        holdout_metrics(stage(_select_test_scores(scores)), RUN_KEY)
    )
    gate_results = apply_gate(
        scores.select(*RUN_KEY).distinct().join(metrics, list(RUN_KEY), "left")
    )
    metric_structs = [
        F.struct(
            F.lit(name).alias("metric_name"),
            F.col(name).alias("metric_value"),
            F.lit(threshold).alias("threshold"),
            (F.col(name) >= threshold).alias("metric_passed"),
            F.col("passed").alias("run_passed"),
        )
        for name, threshold in THRESHOLDS.items()
    ]
    table = UpsertTable(
        scores.sparkSession, path, GATE_RESULT_SCHEMA, [*RUN_KEY, "metric_name"]
    )
    table.upsert(
        gate_results.select(*RUN_KEY, F.inline(F.array(*metric_structs))),
        uuid.uuid4().hex,
    )
    return table.read()


def gate_scored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every run from its row-level scores and write a pass/fail result per metric.

    Metrics are gated at their logged precision of four decimal places. Undefined ones count as 0.
    """
    return upsert_gate_results(
        load_table(spark, data_dir, "run_scores"), new_scratch_path(spark, "verdicts")
    )
