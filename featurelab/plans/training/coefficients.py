"""Fit the final logistic models on all prepared samples and save them with their scaler."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from featurelab.models.linear import LinearFitResult
from featurelab.models.logistic import fit_logistic
from featurelab.models.multinomial import fit_multinomial
from featurelab.operators.labelled import prepare_labelled
from featurelab.plans.labelled.samples import SAMPLE_ID_COL, load_valid_samples
from featurelab.schemas import BIGINT, DOUBLE, FLOWER_MEASURES, INT, schema_of
from featurelab.sources.tables import create_small_dataframe
from featurelab.sources.workspace import new_scratch_path


def fit_final_model(
    samples_df: DataFrame,
    model_dir: str,
    fit_fn: Callable[[DataFrame], LinearFitResult],
) -> DataFrame:
    """Prepare valid samples, fit and save a model, and return coefficients per observed class."""
    spark = samples_df.sparkSession
    prepared = prepare_labelled(samples_df, [SAMPLE_ID_COL])
    model, class_summaries = fit_fn(prepared.rows)
    replace(model, scaler=prepared.scaler).save(spark, model_dir)

    coef_cols = ["intercept", *[f"w_{feature}" for feature in model.features]]
    records = [
        {
            "class_id": label,
            **dict(zip(coef_cols, model.coefficients[label])),
            **summary._asdict(),
        }
        for label, summary in class_summaries.items()
        if summary.n_positive
    ]
    schema = schema_of(
        class_id=INT,
        n_positive=BIGINT,
        **dict.fromkeys(coef_cols, DOUBLE),
        objective=DOUBLE,
        iterations=INT,
    )
    return create_small_dataframe(spark, records, schema)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-vs-rest logistic regression on all prepared samples and return its coefficients."""
    return fit_final_model(
        load_valid_samples(spark, data_dir),
        new_scratch_path(spark, "logistic-model"),
        lambda df: fit_logistic(df, FLOWER_MEASURES)[0],
    )


def train_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multinomial logistic regression and return its coefficients."""
    return fit_final_model(
        load_valid_samples(spark, data_dir),
        new_scratch_path(spark, "multinomial-model"),
        lambda df: fit_multinomial(df, FLOWER_MEASURES),
    )
