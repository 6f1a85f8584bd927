"""Prepare labelled samples and train/test splits for model training."""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators.cleaning import distinct_rows, drop_incomplete
from featurelab.operators.labelled import assemble_features
from featurelab.operators.scaling import Scaler
from featurelab.operators.splitting import SPLIT_COL, TRAIN, split_by_key, split_exactly
from featurelab.schemas import CLASSES, FLOWER_MEASURES, LABEL_COL
from featurelab.sources import files
from featurelab.sources.tables import load_table, write_parquet
from featurelab.sources.workspace import new_scratch_path, stage

SAMPLE_ID_COL = "sample_id"


def select_valid_samples(
    samples: DataFrame, classes: Sequence[int] = CLASSES
) -> DataFrame:
    """Select ID, measures and integer label for samples with finite measures and a known class."""
    valid_df = drop_incomplete(samples, FLOWER_MEASURES).filter(
        F.col(LABEL_COL).isin(*classes)
    )
    return valid_df.select(
        SAMPLE_ID_COL,
        *FLOWER_MEASURES,
        F.col(LABEL_COL).try_cast("int").alias(LABEL_COL),
    )


def load_valid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid samples from `data_dir`, including duplicates."""
    return select_valid_samples(load_table(spark, data_dir, "flower_samples"))


def write_model_inputs(samples: DataFrame, output_dir: str) -> DataFrame:
    """Split valid samples, then write a scaler fit on train and both splits' feature vectors."""
    split_df = stage(
        split_by_key(distinct_rows(samples, [SAMPLE_ID_COL]), F.col(SAMPLE_ID_COL))
    )
    scaler = Scaler.fit(split_df.filter(F.col(SPLIT_COL) == TRAIN), FLOWER_MEASURES)
    files.write_json(
        samples.sparkSession, f"{output_dir}/scaler.json", scaler.to_json()
    )
    vectors = assemble_features(scaler.standardize(split_df), FLOWER_MEASURES)
    return write_parquet(vectors, f"{output_dir}/vectors")


def standardize_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize using training set statistics, write the vectors, and return them as columns."""
    samples = load_valid_samples(spark, data_dir)
    written_df = write_model_inputs(samples, new_scratch_path(spark, "model-inputs"))
    feature_cols = [
        F.nanvl(F.get("values", index), F.lit(None)).alias(name)
        for index, name in enumerate(FLOWER_MEASURES)
    ]
    array_df = written_df.withColumn("values", vector_to_array(F.col("features")))
    return array_df.select(SAMPLE_ID_COL, SPLIT_COL, *feature_cols, LABEL_COL)


def split_exact_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 20% of all samples to the test set using a seeded, unstratified split."""
    samples = load_table(spark, data_dir, "flower_samples")
    return split_exactly(samples.select(SAMPLE_ID_COL, LABEL_COL), SAMPLE_ID_COL)
