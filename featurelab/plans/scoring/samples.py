"""Score labelled samples with registered models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.models.registry import (
    PRODUCTION,
    build_coefficient_table,
    load_model_in_stage,
    score_by_version,
    collect_class_ids,
)
from featurelab.models.scoring import predict_proba
from featurelab.operators.cleaning import distinct_rows, drop_incomplete
from featurelab.operators.gate import THRESHOLDS
from featurelab.operators.joins import Lookup, join_lookups, fits_broadcast
from featurelab.operators.metrics import holdout_metrics
from featurelab.operators.ordered import add_row_number
from featurelab.plans.labelled.samples import SAMPLE_ID_COL, select_valid_samples
from featurelab.schemas import (
    BIGINT,
    BOOLEAN,
    CLASSES,
    DOUBLE,
    FLOWER_MEASURES,
    schema_of,
)
from featurelab.sources.tables import load_table, create_small_dataframe
from featurelab.sources.workspace import stage

CLASS_PROBABILITY_SCHEMA = schema_of(
    sample_id=BIGINT,
    class_id=BIGINT,
    model_version=BIGINT,
    probability=DOUBLE,
    is_predicted=BOOLEAN,
)
BACKTEST_SCHEMA = schema_of(
    model_version=BIGINT, n_rows=BIGINT, **dict.fromkeys(THRESHOLDS, DOUBLE)
)


def predict_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production model's class probabilities for each sample with complete features."""
    production = load_model_in_stage(spark, data_dir, PRODUCTION)
    if production is None:
        return create_small_dataframe(spark, [], CLASS_PROBABILITY_SCHEMA)
    samples_df = drop_incomplete(
        load_table(spark, data_dir, "flower_samples"), FLOWER_MEASURES
    )
    scored_df = predict_proba(production.model, samples_df)
    return scored_df.withColumn("model_version", F.lit(production.version)).to(
        CLASS_PROBABILITY_SCHEMA
    )


def backtest(samples_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Compute metrics for every model version in `weights_df` on deduplicated valid samples."""
    models_df = stage(build_coefficient_table(weights_df))
    n_models = models_df.count()
    if not n_models:
        return create_small_dataframe(samples_df.sparkSession, [], BACKTEST_SCHEMA)
    indexed_models_df = add_row_number(models_df, F.col("model_version"), "turn")
    deduped_df = stage(
        distinct_rows(select_valid_samples(samples_df).drop(SAMPLE_ID_COL))
    )
    model_indices = F.sequence(F.lit(1).cast("bigint"), F.lit(n_models))
    model_lookup = Lookup(indexed_models_df, ["turn"], fits_broadcast(models_df))
    class_ids = collect_class_ids(weights_df, CLASSES)
    joined_df = join_lookups(
        deduped_df.withColumn("turn", F.explode(model_indices)), model_lookup
    )
    scored_df = score_by_version(joined_df, weights_df, class_ids)
    metrics_df = holdout_metrics(scored_df, ["model_version"], class_ids)
    evaluated_df = models_df.join(metrics_df, "model_version", "left")
    return evaluated_df.withColumn("n_rows", F.zeroifnull("n_test")).to(BACKTEST_SCHEMA)


def backtest_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved model versions on the current deduplicated samples, using shared scans."""
    samples_df = load_table(spark, data_dir, "flower_samples")
    return backtest(samples_df, load_table(spark, data_dir, "model_weights"))
