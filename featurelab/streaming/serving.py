"""Streaming inference on scoring requests, and prediction monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.times import HOUR, period_start
from featurelab.models.registry import PRODUCTION, load_model_in_stage
from featurelab.models.scoring import (
    RESPONSE_SCHEMA,
    Model,
    score_validated_requests,
    load_model,
    rejections,
)
from featurelab.operators.requests import validate_records
from featurelab.operators.summaries import AggregationSpec, count_of, sum_of
from featurelab.operators.upserts import AggregateTable
from featurelab.plans.training.forests import run_forest_job
from featurelab.schemas import BIGINT, DOUBLE, INT, TIMESTAMP, schema_of
from featurelab.sources.tables import create_small_dataframe, stream_table, table_path
from featurelab.sources.workspace import new_scratch_path
from featurelab.streaming.arrivals import deduplicate_stream
from featurelab.streaming.runner import StreamRun

HOURLY_PREDICTIONS_SCHEMA = schema_of(
    hour_start=TIMESTAMP, prediction=INT, n_requests=BIGINT, avg_confidence=DOUBLE
)


def score_stream(requests: DataFrame, model: Model, run: StreamRun) -> list[DataFrame]:
    """Write one response per request id to `answers` and record invalid requests in `rejected`."""
    return run.route(
        _deduplicate_requests(requests, model),
        answers=lambda batch: score_validated_requests(model, batch),
        rejected=rejections,
    )


def monitor_predictions(requests: DataFrame, model: Model, run: StreamRun) -> DataFrame:
    """Maintain request counts and mean confidence per hour and predicted class in `hours`.

    Rejected requests are counted under a null class.
    """
    hour_start = period_start(F.col("received_ts"), HOUR)
    scored = model.transform(_deduplicate_requests(requests, model)).withColumn(
        "hour_start", hour_start
    )
    run.accumulate(scored, "hours", _hourly_class_agg_spec())
    return read_answer_hours(requests.sparkSession, run.output)


def read_answer_hours(spark: SparkSession, output: str) -> DataFrame:
    """Read the hourly prediction statistics that `monitor_predictions` has written so far."""
    hourly_stats = AggregateTable(
        spark, f"{output}/hours", _hourly_class_agg_spec()
    ).read()
    mean_confidence = F.col("confidence_sum") / F.col("n_requests")
    return hourly_stats.withColumn("avg_confidence", mean_confidence).select(
        HOURLY_PREDICTIONS_SCHEMA.names
    )


def _hourly_class_agg_spec() -> AggregationSpec:
    measures = {"n_requests": count_of(), "confidence_sum": sum_of("confidence")}
    return AggregationSpec(["hour_start", "prediction"], measures)


def _deduplicate_requests(requests: DataFrame, model: Model) -> DataFrame:
    return deduplicate_stream(
        validate_records(requests, model.features), ["request_id"]
    )


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the request stream and score it with the production model."""
    production = load_model_in_stage(spark, data_dir, PRODUCTION)
    if production is None:
        return create_small_dataframe(spark, [], RESPONSE_SCHEMA)
    requests = stream_table(spark, data_dir, "scoring_requests")
    return score_stream(
        requests, production.model, StreamRun.in_workspace(spark, "serving")
    )[0]


def stream_forest_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest, then score the request stream with the saved model."""
    model_dir = new_scratch_path(spark, "forest")
    run_forest_job(spark, table_path(data_dir, "flower_samples"), model_dir)
    requests = stream_table(spark, data_dir, "scoring_requests")
    run = StreamRun.in_workspace(spark, "forest-serving")
    return score_stream(requests, load_model(spark, model_dir), run)[0]


def stream_scoring_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production model's hourly class distribution, confidence and rejection counts."""
    production = load_model_in_stage(spark, data_dir, PRODUCTION)
    if production is None:
        return create_small_dataframe(spark, [], HOURLY_PREDICTIONS_SCHEMA)
    requests = stream_table(spark, data_dir, "scoring_requests")
    return monitor_predictions(
        requests, production.model, StreamRun.in_workspace(spark, "monitor")
    )
