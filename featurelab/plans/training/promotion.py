"""Promote the Staging model to Production if it passes the quality gate and no metric regresses."""

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.models.registry import (
    PRODUCTION,
    STAGING,
    ModelRegistry,
    get_latest_version_in_stage,
)
from featurelab.operators.gate import THRESHOLDS
from featurelab.operators.metrics import round_metrics
from featurelab.plans.scoring.samples import backtest
from featurelab.schemas import BIGINT, DOUBLE, STRING, schema_of
from featurelab.sources import files
from featurelab.sources.appends import validate_label
from featurelab.sources.tables import (
    load_table,
    scan_parquet,
    create_small_dataframe,
    write_parquet,
)
from featurelab.sources.workspace import new_scratch_path

logger = logging.getLogger(__name__)

PROMOTED = "promoted"

_PREVIOUS_STAGE_SCHEMA = schema_of(model_version=BIGINT, previous_stage=STRING)
_MODEL_COMPARISON_SCHEMA = schema_of(
    model_version=BIGINT, decision=STRING, **dict.fromkeys(THRESHOLDS, DOUBLE)
)


def run_promotion_job(
    samples_df: DataFrame,
    registry_dir: str,
    output_dir: str,
    description: str,
    execution_id: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Evaluate Staging and Production on labelled samples, and promote Staging if it qualifies.

    `registry_dir` contains the `model_versions` and `model_weights` tables; stage transitions are
    applied to a copy under `output_dir`. The decision is persisted before it is applied, so reruns
    with the same `execution_id` are idempotent. Return every version with its previous and current
    stage, and a report with the `decision` and each failing metric.
    """
    spark = samples_df.sparkSession
    registry = ModelRegistry(spark, f"{output_dir}/registry")
    registry.start_from(load_table(spark, registry_dir, "model_versions"))
    decision_dir = f"{output_dir}/promotions/{validate_label(execution_id)}"

    def write_decision(temp_dir: str) -> None:
        versions_df = registry.read()
        weights_df = load_table(spark, registry_dir, "model_weights")
        previous_stages_df = versions_df.select("model_version", "stage").toDF(
            *_PREVIOUS_STAGE_SCHEMA.names
        )
        write_parquet(previous_stages_df, f"{temp_dir}/stages")
        files.write_json(
            spark,
            f"{temp_dir}/report.json",
            _evaluate_promotion(samples_df, versions_df, weights_df),
        )

    files.publish_once(spark, decision_dir, write_decision)
    report = files.read_json(spark, f"{decision_dir}/report.json")
    logger.info(
        "decision: %s", "; ".join([str(report["decision"]), *report["failures"]])
    )
    candidate = report["candidate"]
    incumbent = report["incumbent"]
    if report["decision"] == PROMOTED:
        registry.promote(
            candidate["model_version"], description, f"promotion-{execution_id}"
        )
    comparison_rows = [
        candidate and {**candidate, "decision": report["decision"]},
        incumbent,
    ]
    result_df = (
        scan_parquet(spark, f"{decision_dir}/stages", _PREVIOUS_STAGE_SCHEMA)
        .join(registry.read().select("model_version", "stage"), "model_version")
        .join(
            create_small_dataframe(
                spark, [*filter(None, comparison_rows)], _MODEL_COMPARISON_SCHEMA
            ),
            "model_version",
            "left",
        )
    )
    return result_df, report


def _evaluate_promotion(
    samples_df: DataFrame, versions_df: DataFrame, weights_df: DataFrame
) -> dict[str, Any]:
    latest_versions = [
        get_latest_version_in_stage(versions_df, weights_df, stage)
        for stage in (STAGING, PRODUCTION)
    ]
    metrics_df = backtest(
        samples_df, weights_df.filter(F.col("model_version").isin(latest_versions))
    )
    rounded_df = round_metrics(metrics_df).fillna(0.0, list(THRESHOLDS))
    metrics_by_version = {
        row.model_version: row.asDict() for row in rounded_df.take(len(latest_versions))
    }
    candidate, incumbent = map(metrics_by_version.get, latest_versions)
    if candidate is None:
        decision, failures = None, []
    elif failures := _get_threshold_failures(candidate, THRESHOLDS):
        decision = "failed_gate"
    elif incumbent and (failures := _get_threshold_failures(candidate, incumbent)):
        decision = "worse"
    else:
        decision = PROMOTED
    return dict(
        decision=decision, failures=failures, candidate=candidate, incumbent=incumbent
    )


def _get_threshold_failures(
    metrics: Mapping[str, float], thresholds: Mapping[str, float]
) -> list[str]:
    failed_metrics = [name for name in THRESHOLDS if metrics[name] < thresholds[name]]
    return [
        f"{name} is {metrics[name]}, below {thresholds[name]}"
        for name in failed_metrics
    ]


def promote_staging_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote Staging in a copy of the registry if it passes the gate and no metric regresses."""
    samples_df = load_table(spark, data_dir, "flower_samples")
    output_dir = new_scratch_path(spark, "promotion")
    description = "passed the quality gate on the current samples"
    return run_promotion_job(samples_df, data_dir, output_dir, description, "first")[0]
