"""Enrichment of streaming events with the features used in model training."""

from pyspark.sql import DataFrame, SparkSession

from featurelab.operators.cleaning import keep_valid_measures
from featurelab.operators.joins import Lookup, join_lookups, prune_lookups, write_lookup
from featurelab.plans.clicks.cleaning import load_cleaned_clicks
from featurelab.plans.clicks.encoders import (
    ENCODED_COLUMNS,
    ENCODER_INPUTS,
    ClickEncoder,
)
from featurelab.plans.clicks.features import product_grouping, user_grouping
from featurelab.schemas import CLICK_KEY
from featurelab.sources.tables import stream_table
from featurelab.sources.workspace import new_scratch_path, stage
from featurelab.streaming.runner import StreamRun

ENRICHED_COLUMNS = (
    "event_id",
    "user_id",
    "product_id",
    "user_click_count",
    "user_avg_purchase",
    "product_click_count",
    "product_avg_purchase",
    *ENCODED_COLUMNS,
)


def save_serving_features(clicks: DataFrame, features_dir: str) -> None:
    """Build and save the user and product feature tables and the encoder from cleaned clicks."""
    clicks = stage(clicks.select(*CLICK_KEY, *ENCODER_INPUTS))
    for name, grouping in (
        ("users", user_grouping()),
        ("products", product_grouping()),
    ):
        write_lookup(grouping.table(clicks), grouping.keys, f"{features_dir}/{name}")
    ClickEncoder.fit(clicks, features_dir)


def enrich_events(events: DataFrame, features_dir: str, run: StreamRun) -> DataFrame:
    """Join valid events with the saved features and append them to `enriched`.

    Unseen user and product IDs get a click count of 0.
    """
    spark = events.sparkSession
    encoder = ClickEncoder.load(spark, features_dir)
    users = Lookup.measured(spark.read.parquet(f"{features_dir}/users"), ["user_id"])
    products = Lookup.measured(
        spark.read.parquet(f"{features_dir}/products"), ["product_id"]
    )

    def enrich_batch(batch: DataFrame) -> DataFrame:
        lookups = prune_lookups([users, products], batch)
        joined = join_lookups(encoder.transform(batch), *lookups, key_source=batch)
        zero_filled = joined.fillna(0, ["user_click_count", "product_click_count"])
        return zero_filled.select(*ENRICHED_COLUMNS)

    return run.route(keep_valid_measures(events), cache=True, enriched=enrich_batch)[0]


def stream_enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit features on the click log and join them to the click event stream."""
    features_dir = new_scratch_path(spark, "serving-features")
    save_serving_features(
        load_cleaned_clicks(spark, data_dir, [*CLICK_KEY, *ENCODER_INPUTS]),
        features_dir,
    )
    run = StreamRun.in_workspace(spark, "enriched-events")
    return enrich_events(
        stream_table(spark, data_dir, "click_events"), features_dir, run
    )
