"""Model quality gate: a run passes if every metric meets its threshold."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.functions.numeric import finite_or_null

# Minimum passing value per metric. Failures are reported in this order.
THRESHOLDS = {"accuracy": 0.90, "f1_macro": 0.85, "auc_ovr": 0.95}


def with_logged_metrics(
    runs: DataFrame, log_df: DataFrame, thresholds: Mapping[str, float] = THRESHOLDS
) -> DataFrame:
    """Add a column per gated metric with its latest logged value, taking the largest on ties.

    Non-finite values are treated as 0. A metric that was never logged is null.
    """
    value = F.zeroifnull(finite_or_null(F.col("metric_value")))
    entry = F.struct("logged_ts", value.alias("value"))
    latest = [
        F.max(F.when(F.col("metric_name") == name, entry))["value"].alias(name)
        for name in thresholds
    ]
    metrics = (
        log_df.filter(F.col("metric_name").isin(*thresholds))
        .groupBy("run_id")
        .agg(*latest)
    )
    return runs.join(metrics, "run_id", "left")


def apply_gate(
    metrics: DataFrame, thresholds: Mapping[str, float] = THRESHOLDS
) -> DataFrame:
    """Add `passed` and `failures` (comma-separated metric names), filling null metrics with 0."""
    failed_names = [
        F.when(F.col(name) < threshold, name) for name, threshold in thresholds.items()
    ]
    failures = F.concat_ws(",", *failed_names)
    return metrics.fillna(0.0, list(thresholds)).withColumns(
        {"passed": failures == "", "failures": failures}
    )
