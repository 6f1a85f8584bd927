"""Train the random forest used for serving and compare it with logistic regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.models.forest import (
    ForestModel,
    ForestSettings,
    fit_forest,
    repartition_evenly,
)
from featurelab.models.logistic import fit_logistic
from featurelab.models.scoring import score_with_saved_model
from featurelab.operators.labelled import prepare_labelled
from featurelab.operators.metrics import round_metrics, holdout_metrics
from featurelab.operators.splitting import SPLIT_COL, TEST, TRAIN, split_by_key
from featurelab.plans.labelled.samples import (
    SAMPLE_ID_COL,
    load_valid_samples,
    select_valid_samples,
)
from featurelab.schemas import CLASSES, FLOWER_MEASURES, LABEL_COL
from featurelab.sources.tables import read_parquet, table_path, write_parquet
from featurelab.sources.workspace import new_scratch_path

_PREDICTION_FIELDS = ("class_scores", "prediction", "confidence")


def run_forest_job(
    spark: SparkSession,
    input_path: str,
    model_dir: str,
    settings: ForestSettings = ForestSettings(),
) -> ForestModel:
    """Fit a random forest on the unscaled features of all valid samples and save it for scoring."""
    model = fit_forest(
        select_valid_samples(read_parquet(spark, input_path)), FLOWER_MEASURES, settings
    )
    model.save(spark, model_dir)
    return model


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest, then score the training data with the saved model."""
    model_dir = new_scratch_path(spark, "forest")
    run_forest_job(spark, table_path(data_dir, "flower_samples"), model_dir)
    scored_df = score_with_saved_model(
        repartition_evenly(load_valid_samples(spark, data_dir)), model_dir
    )
    proba_cols = [
        F.get("class_scores", label).alias(f"proba_{label}") for label in CLASSES
    ]
    return scored_df.select(
        SAMPLE_ID_COL, LABEL_COL, "prediction", "confidence", *proba_cols
    )


def compare_model_families(
    samples_df: DataFrame, output_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit both models on the same split and write test `answers` and `metrics` to `output_dir`."""
    split_df = split_by_key(
        prepare_labelled(samples_df, [SAMPLE_ID_COL]).rows, F.col(SAMPLE_ID_COL)
    )
    train_df = split_df.filter(F.col(SPLIT_COL) == TRAIN)
    models = {
        "forest": fit_forest(train_df, FLOWER_MEASURES, settings),
        "logistic": fit_logistic(train_df, FLOWER_MEASURES)[0].model,
    }
    test_df = split_df.filter(F.col(SPLIT_COL) == TEST)
    for name, model in models.items():
        test_df = model.transform(test_df).select(
            *test_df.columns, F.struct(*_PREDICTION_FIELDS).alias(name)
        )
    predictions_df = write_parquet(
        test_df.select(SAMPLE_ID_COL, LABEL_COL, *models), f"{output_dir}/answers"
    )

    unpivoted_df = predictions_df.unpivot(LABEL_COL, list(models), "model", "answer")
    metrics_df = holdout_metrics(
        unpivoted_df.select("model", LABEL_COL, "answer.*"), ["model"]
    )
    write_parquet(round_metrics(metrics_df), f"{output_dir}/metrics")
    return predictions_df


def compare_forest_with_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's predicted class and confidence for every test sample."""
    samples_df = load_valid_samples(spark, data_dir)
    return compare_model_families(
        samples_df, new_scratch_path(spark, "model-comparison")
    ).select(
        SAMPLE_ID_COL,
        LABEL_COL,
        F.col("forest.prediction").alias("forest_class"),
        F.col("forest.confidence").alias("forest_confidence"),
        F.col("logistic.prediction").alias("logistic_class"),
        F.col("logistic.confidence").alias("logistic_confidence"),
    )
