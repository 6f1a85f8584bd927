"""A string-label classifier that predicts a click's category from its three numeric features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.csv_fields import MISSING_MARKERS
from featurelab.models.linear import LinearModel, class_index
from featurelab.models.project import Project
from featurelab.operators.labelled import prepare_labelled
from featurelab.operators.splitting import SPLIT_COL, TEST, split_by_key
from featurelab.plans.clicks.cleaning import load_cleaned_clicks
from featurelab.plans.labelled.preparation import save_prepared
from featurelab.plans.training.experiments import run_experiments
from featurelab.schemas import (
    CLICK_SCHEMA,
    CLICK_KEY,
    CLICK_MEASURES,
    DOUBLE,
    LABEL_COL,
    STRING,
    schema_of,
)
from featurelab.sources.snapshots import read_snapshot
from featurelab.sources.tables import create_small_dataframe
from featurelab.sources.workspace import new_scratch_path

CATEGORY_PREDICTION_SCHEMA = schema_of(
    **{name: CLICK_SCHEMA[name].dataType for name in CLICK_KEY},
    target=STRING,
    prediction=STRING,
    confidence=DOUBLE,
    target_probability=DOUBLE,
)


def train_and_predict_categories(clicks_df: DataFrame, project: Project) -> DataFrame:
    """Snapshot cleaned clicks, train a classifier, and predict category names for held-out users.

    Every category in the training split becomes a class, however rare. Categories that appear only
    in the test split get probability 0.
    """
    label = F.col("product_category")
    labelled_df = clicks_df.filter(~label.isin(*MISSING_MARKERS))
    samples_df = labelled_df.select(*CLICK_KEY, *CLICK_MEASURES, label.alias(LABEL_COL))
    data_version = save_prepared(
        prepare_labelled(samples_df, CLICK_KEY), project.snapshots
    )
    [run] = run_experiments(project, data_version=data_version, split_by="user_id")
    model = LinearModel.load(project.spark, project.runs.model_folder(run.run_id))
    if not model.class_names:
        return create_small_dataframe(project.spark, [], CATEGORY_PREDICTION_SCHEMA)
    prepared_df = read_snapshot(project.spark, project.snapshots, data_version).rows
    test_df = split_by_key(prepared_df, F.col("user_id")).filter(
        F.col(SPLIT_COL) == TEST
    )
    target_score = F.get(
        "class_scores", class_index(F.col(LABEL_COL), model.class_names)
    )
    scored_df = model.for_standardized_rows().transform(test_df)
    return scored_df.withColumn("target_probability", F.zeroifnull(target_score)).to(
        CATEGORY_PREDICTION_SCHEMA
    )


def train_on_text_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the category classifier on clicks and predict category names for held-out users."""
    clicks_df = load_cleaned_clicks(
        spark, data_dir, [*CLICK_KEY, *CLICK_MEASURES, "product_category"]
    )
    return train_and_predict_categories(
        clicks_df, Project(spark, new_scratch_path(spark, "category-model"))
    )
