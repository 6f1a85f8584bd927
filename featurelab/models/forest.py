"""Random forest training and scoring with MLlib."""

import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.columns import all_of
from featurelab.functions.draws import DEFAULT_SEED
from featurelab.operators.bins import WEIGHT_COL, collapse_to_weighted_rows, fit_bins
from featurelab.schemas import CLASSES, LABEL_COL
from featurelab.session import get_shuffle_partition_count
from featurelab.sources import files
from featurelab.sources.workspace import scratch_tables

# Manifest that records the current forest's subfolder and the settings it was fitted with.
FOREST_FILE = "forest.json"

_ROWS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 8


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters, including every setting that affects random sampling.

    Rows are sampled within `n_partitions` hash partitions; the default is derived from the row
    count. The same rows and settings therefore produce the same forest on any cluster.

    A tree uses only a row's bins and label. With at least twice `min_draws` rows, rows that share
    these are collapsed into weighted rows before sampling, each representing at most 1/`min_draws`
    of the input. Every row still contributes. With None, rows are always sampled individually.
    """

    n_trees: int = 100
    # On the flower samples, held-out accuracy peaks at this depth.
    max_depth: int = 12
    max_bins: int = 32
    seed: int = DEFAULT_SEED
    n_partitions: int | None = None
    min_draws: int | None = 250_000


@dataclass(frozen=True)
class ForestModel:
    """A fitted forest together with the pipeline stage that defines its feature order."""

    stages: PipelineModel
    settings: ForestSettings

    @property
    def features(self) -> list[str]:
        """The input columns, in feature order."""
        return self.stages.stages[0].getInputCols()

    @property
    def classes(self) -> list[int]:
        """The classes, in the order of `class_scores`."""
        return list(range(self.stages.stages[-1].numClasses))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `class_scores`, `prediction` and `confidence`; nulls where a feature is null."""
        has_all_features = all_of(F.col(name).isNotNull() for name in self.features)
        scores = F.when(has_all_features, vector_to_array(F.col("_probability"))).alias(
            "class_scores"
        )
        confidence = F.array_max("class_scores")
        prediction = (F.array_position("class_scores", confidence) - 1).cast("int")
        scored_df = self.stages.transform(df).select(*df.columns, scores)
        return scored_df.withColumns(
            {"prediction": prediction, "confidence": confidence}
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new subfolder, then atomically point the manifest at it.

        Raises FileExistsError if the folder has unrelated content. Older forests are not deleted.
        """
        if not all(
            name.startswith("forest") for name in files.list_names(spark, folder)
        ):
            raise FileExistsError(f"{folder} holds something other than a saved forest")
        manifest = {
            "stages": f"forest-{uuid.uuid4().hex}",
            "settings": asdict(self.settings),
        }
        self.stages.save(f"{folder}/{manifest['stages']}")
        files.write_json(spark, f"{folder}/{FOREST_FILE}", manifest)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ForestModel":
        """Load a model written by `save`."""
        if not files.exists(spark, f"{folder}/{FOREST_FILE}"):
            raise FileNotFoundError(f"no saved model in {folder}")
        manifest = files.read_json(spark, f"{folder}/{FOREST_FILE}")
        stages = PipelineModel.load(f"{folder}/{manifest['stages']}")
        return cls(stages, ForestSettings(**manifest["settings"]))


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition across all tasks, as file splits are too coarse for a forest's per-row cost."""
    return df.repartition(get_shuffle_partition_count(df.sparkSession))


def fit_forest(
    df: DataFrame,
    features: Sequence[str],
    settings: ForestSettings = ForestSettings(),
    n_classes: int = len(CLASSES),
) -> ForestModel:
    """Fit a random forest on rows with finite features and a label from 0 to `n_classes - 1`."""
    n_rows = df.count()
    if not n_rows:
        raise ValueError("there are no rows to fit a forest on")
    # Declare the class count so that classes missing from the training data still get a score.
    nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    label = F.col(LABEL_COL).cast("double").alias(LABEL_COL, metadata=nominal_metadata)
    forest = _build_classifier(settings)
    max_weight = n_rows // (settings.min_draws or n_rows)
    if max_weight <= 1:
        return _fit_pipeline(
            forest, df.select(*features, label), features, n_rows, settings
        )

    bucketizer = fit_bins(df, features, settings.max_bins)
    # Mark the bins as numeric; otherwise MLlib would treat them as unordered categories.
    bin_names = bucketizer.getOutputCols()
    numeric_metadata = {"ml_attr": {"type": "numeric"}}
    bin_cols = [
        F.col(name).alias(name, metadata=numeric_metadata) for name in bin_names
    ]
    # MLlib may reserve one bin for zeros, even though there are none.
    forest.setWeightCol(WEIGHT_COL).setMaxBins(settings.max_bins + 1)
    with scratch_tables(df.sparkSession) as materialize:
        binned_df = bucketizer.transform(df).select(*bin_names, LABEL_COL)
        weighted_df = materialize(
            collapse_to_weighted_rows(binned_df, max_weight)
        ).select(*bin_cols, label, WEIGHT_COL)
        model = _fit_pipeline(
            forest, weighted_df, bin_names, weighted_df.count(), settings
        )
    return replace(model, stages=PipelineModel([bucketizer, *model.stages.stages]))


def _fit_pipeline(
    forest: RandomForestClassifier,
    df: DataFrame,
    features: Sequence[str],
    n_rows: int,
    settings: ForestSettings,
) -> ForestModel:
    default_partitions = max(math.ceil(n_rows / _ROWS_PER_PARTITION), _MIN_PARTITIONS)
    settings = replace(
        settings, n_partitions=settings.n_partitions or default_partitions
    )
    assembler = VectorAssembler(
        inputCols=list(features), outputCol="_features", handleInvalid="keep"
    )
    # Sort so that a partition recomputed after executor loss gets the same bootstrap sample.
    df = df.repartition(settings.n_partitions, *df.columns).sortWithinPartitions(
        df.columns
    )
    return ForestModel(
        PipelineModel([assembler, forest.fit(assembler.transform(df))]), settings
    )


def _build_classifier(settings: ForestSettings) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="_features",
        labelCol=LABEL_COL,
        rawPredictionCol="",
        probabilityCol="_probability",
        predictionCol="",
        numTrees=settings.n_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        featureSubsetStrategy="sqrt",
        seed=settings.seed,
    )
