"""Validate and score logged scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.models.registry import (
    PRODUCTION,
    STAGING,
    build_coefficient_table,
    load_model_in_stage,
    score_by_version,
    collect_class_ids,
)
from featurelab.models.scoring import score_validated_requests, load_model, rejections
from featurelab.operators.joins import Lookup, join_lookups, fits_broadcast
from featurelab.operators.ordered import add_as_of_count, add_row_number
from featurelab.operators.requests import validate_records
from featurelab.plans.training.forests import run_forest_job
from featurelab.schemas import BIGINT, CLASSES, DOUBLE, INT, schema_of
from featurelab.sources.tables import (
    load_table,
    create_small_dataframe,
    table_path,
    write_parquet,
)
from featurelab.sources.workspace import new_scratch_path, stage

SERVED_PREDICTION_SCHEMA = schema_of(
    request_id=BIGINT, model_version=BIGINT, prediction=INT, confidence=DOUBLE
)
STAGE_COMPARISON_SCHEMA = schema_of(
    production_class=INT,
    staging_class=INT,
    n_requests=BIGINT,
    production_confidence=DOUBLE,
    staging_confidence=DOUBLE,
)


def run_scoring_job(
    requests_df: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Score deduplicated requests with a saved model and write `answers` and `rejected`."""
    model = load_model(requests_df.sparkSession, model_dir)
    validated_df = stage(validate_records(requests_df, model.features).distinct())
    write_parquet(rejections(validated_df), f"{output_dir}/rejected")
    return write_parquet(
        score_validated_requests(model, validated_df), f"{output_dir}/answers"
    )


def _load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid requests, deduplicating after parsing to avoid shuffling request bodies."""
    validated_df = validate_records(load_table(spark, data_dir, "scoring_requests"))
    return validated_df.filter(F.col("error").isNull()).drop("error").distinct()


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four parsed features or the rejection reason for each distinct request."""
    requests_df = load_table(spark, data_dir, "scoring_requests").drop("received_ts")
    return validate_records(requests_df).distinct()


def score_requests_with_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest, then score the logged requests with the saved model."""
    output_dir = new_scratch_path(spark, "forest-scoring")
    run_forest_job(spark, table_path(data_dir, "flower_samples"), f"{output_dir}/model")
    requests_df = load_table(spark, data_dir, "scoring_requests")
    return run_scoring_job(requests_df, f"{output_dir}/model", output_dir)


def score_requests_as_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request with the version that was in production when it arrived."""
    weights_df = load_table(spark, data_dir, "model_weights")
    promoted_df = load_table(spark, data_dir, "model_versions").dropna(
        subset="promoted_ts"
    )
    models_df = stage(
        promoted_df.join(build_coefficient_table(weights_df), "model_version")
    )
    ranked_df = add_row_number(
        models_df, F.struct("promoted_ts", "model_version"), "promotion"
    )
    model_lookup = Lookup(
        ranked_df.select("promotion", "model_version", "coefficients"),
        ["promotion"],
        fits_broadcast(models_df),
    )
    promoted_ts_df = models_df.select("promoted_ts")
    requests_df = add_as_of_count(
        _load_valid_requests(spark, data_dir),
        "received_ts",
        promoted_ts_df,
        "promotion",
    )
    class_ids = collect_class_ids(weights_df, CLASSES)
    return score_by_version(
        join_lookups(requests_df, model_lookup), weights_df, class_ids
    ).to(SERVED_PREDICTION_SCHEMA)


def compare_staging_with_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid requests grouped by their production and staging predictions.

    Rows where the classes differ show the predictions that a promotion would change. The result is
    empty unless both stages have a model.
    """
    requests_df = _load_valid_requests(spark, data_dir)
    for stage_name in (PRODUCTION, STAGING):
        registered_model = load_model_in_stage(spark, data_dir, stage_name)
        if registered_model is None:
            return create_small_dataframe(spark, [], STAGE_COMPARISON_SCHEMA)
        requests_df = registered_model.model.transform(requests_df).select(
            *requests_df.columns,
            F.col("prediction").alias(f"{stage_name.lower()}_class"),
            F.col("confidence").alias(f"{stage_name.lower()}_confidence"),
        )
    avg_exprs = [
        F.avg(name).alias(name)
        for name in ("production_confidence", "staging_confidence")
    ]
    grouped = requests_df.groupBy("production_class", "staging_class")
    return grouped.agg(F.count("*").alias("n_requests"), *avg_exprs)
