"""Scoring with linear or random forest models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.models.forest import ForestModel
from featurelab.models.linear import MODEL_FILE, LinearModel
from featurelab.models.project import REGISTRY_FOLDER, Project
from featurelab.models.registry import PRODUCTION, load_model_in_stage
from featurelab.schemas import BIGINT, BOOLEAN, DOUBLE, INT, schema_of
from featurelab.sources import files
from featurelab.sources.tables import table_path

Model = LinearModel | ForestModel

RESPONSE_SCHEMA = schema_of(
    request_id=BIGINT, is_valid=BOOLEAN, prediction=INT, confidence=DOUBLE
)


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load the model saved in a folder, or the Production model of a project or data folder."""
    if files.exists(spark, f"{folder}/{MODEL_FILE}"):
        return LinearModel.load(spark, folder)
    if files.exists(spark, f"{folder}/{REGISTRY_FOLDER}"):
        model = Project(spark, folder).production_model()
    elif files.exists(spark, table_path(folder, "model_versions")):
        production = load_model_in_stage(spark, folder, PRODUCTION)
        model = production and production.model
    else:
        return ForestModel.load(spark, folder)
    if model is None:
        raise LookupError(f"{folder} has no model in {PRODUCTION}")
    return model


def score_with_saved_model(df: DataFrame, folder: str) -> DataFrame:
    """Add `class_scores`, `prediction` and `confidence` from a saved model."""
    return load_model(df.sparkSession, folder).transform(df)


def predict_proba(model: Model, df: DataFrame) -> DataFrame:
    """Return one row per input row and `class_id`, with its `probability` and `is_predicted`."""
    class_names = getattr(model, "class_names", None) or model.classes
    class_structs = [
        F.struct(
            F.lit(label).cast("bigint").alias("class_id"),
            F.get("class_scores", position).alias("probability"),
            (F.col("prediction") == class_names[position]).alias("is_predicted"),
        )
        for position, label in enumerate(model.classes)
    ]
    return model.transform(df).select(*df.columns, F.inline(F.array(*class_structs)))


def score_validated_requests(model: Model, validated_df: DataFrame) -> DataFrame:
    """Return a response for each validated request; rejected requests have a null prediction."""
    return model.transform(validated_df).select(
        "request_id",
        F.col("error").isNull().alias("is_valid"),
        "prediction",
        "confidence",
    )


def rejections(validated_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with the reason."""
    invalid_df = validated_df.filter(F.col("error").isNotNull())
    return invalid_df.select(
        "request_id", "received_ts", F.col("error").alias("reason")
    )
