"""Streaming inference on click events with the saved high-spend model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.columns import first_failed_check
from featurelab.functions.numeric import is_positive
from featurelab.plans.training.spend import (
    SpendModel,
    fit_on_past_clicks,
    prepare_timestamped_clicks,
)
from featurelab.schemas import CLICK_CATEGORIES
from featurelab.sources.tables import load_table, stream_table
from featurelab.sources.workspace import new_scratch_path
from featurelab.streaming.runner import StreamRun

SCORING_INPUTS = (
    "user_id",
    "product_id",
    *CLICK_CATEGORIES,
    "click_duration",
    "page_views",
)


def score_click_stream(
    events: DataFrame, model_dir: str, run: StreamRun
) -> list[DataFrame]:
    """Append high-spend probabilities for valid events to `scores`, and invalid ones to `rejected`.

    The model must already exist and is loaded once. A valid event has a positive duration and
    non-negative page views. The purchase amount is ignored, and events are not deduplicated.
    """
    model = SpendModel.load(events.sparkSession, model_dir)
    checks = {
        "bad_duration": is_positive(F.col("click_duration")),
        "bad_views": F.col("page_views") >= 0,
    }
    is_valid = F.col("reason").isNull()
    return run.route(
        events.withColumn("reason", first_failed_check(checks)),
        scores=lambda batch: model.with_score(
            batch.filter(is_valid).select("event_id", *SCORING_INPUTS)
        ),
        rejected=lambda batch: batch.filter(~is_valid),
    )


def stream_score_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the spend model, then score the click event stream with the saved model."""
    model_dir = new_scratch_path(spark, "spend-model")
    fit_on_past_clicks(
        prepare_timestamped_clicks(load_table(spark, data_dir, "click_log")), model_dir
    )
    events = stream_table(spark, data_dir, "click_events")
    return score_click_stream(
        events, model_dir, StreamRun.in_workspace(spark, "click-scores")
    )[0]
