"""Model registry: versions, their stages, and linear models built from registered weights."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurelab.models.linear import LinearModel, score_linear
from featurelab.operators.gate import THRESHOLDS
from featurelab.operators.upserts import UpsertTable
from featurelab.schemas import BIGINT, DOUBLE, MODEL_VERSION_SCHEMA, STRING, schema_of
from featurelab.sources.tables import load_table, create_small_dataframe

STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"

REGISTRY_ENTRY_SCHEMA = StructType(
    [
        *MODEL_VERSION_SCHEMA,
        *schema_of(
            run_id=BIGINT, description=STRING, **dict.fromkeys(THRESHOLDS, DOUBLE)
        ),
    ]
)


class ModelRegistry:
    """A persistent table of model versions, with at most one each in Staging and Production."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = UpsertTable(spark, path, REGISTRY_ENTRY_SCHEMA, ["model_version"])

    def read(self) -> DataFrame:
        """Return all model versions."""
        return self._table.read()

    def start_from(self, versions: DataFrame) -> None:
        """Seed the registry with existing versions; only the first call has an effect."""
        self._table.upsert(versions.to(REGISTRY_ENTRY_SCHEMA), "imported")

    def register(
        self, run_id: int, metrics: Mapping[str, float], description: str = ""
    ) -> int:
        """Register a run's model in Staging and return its version; idempotent per `run_id`."""
        run_version = F.when(F.col("run_id") == run_id, F.col("model_version"))
        existing_version, latest_version = (
            self.read().agg(F.max(run_version), F.max("model_version")).first()
        )
        if existing_version is not None:
            return existing_version
        entry = {
            **metrics,
            "model_version": 1 if latest_version is None else latest_version + 1,
            "stage": STAGING,
            "registered_ts": datetime.now(UTC),
            "run_id": run_id,
            "description": description,
        }
        self._enter(
            STAGING,
            create_small_dataframe(self._spark, [entry], REGISTRY_ENTRY_SCHEMA),
            f"run-{run_id}",
        )
        return entry["model_version"]

    def promote(
        self,
        version: int,
        description: str | None = None,
        idempotency_key: str | None = None,
    ) -> None:
        """Promote a version to Production and archive the previous one, once per `idempotency_key`."""
        entry_df = self.read().filter(F.col("model_version") == version)
        entry = entry_df.first()
        if entry is None:
            raise LookupError(f"unknown model version {version}")
        if entry.stage == PRODUCTION:
            return
        now = datetime.now(UTC)
        updates = {
            "stage": F.lit(PRODUCTION),
            "promoted_ts": F.lit(now),
            "description": F.coalesce(F.lit(description), "description"),
        }
        idempotency_key = idempotency_key or f"promote-{version}-{now.timestamp()}"
        self._enter(PRODUCTION, entry_df.withColumns(updates), idempotency_key)

    def _enter(self, stage: str, entry_df: DataFrame, idempotency_key: str) -> None:
        """Write the entry and archive the versions currently in `stage`, in one atomic upsert."""
        archived_df = (
            self.read()
            .filter(F.col("stage") == stage)
            .withColumn("stage", F.lit(ARCHIVED))
        )
        self._table.upsert(archived_df.unionByName(entry_df), idempotency_key)


class RegisteredModel(NamedTuple):
    """A one-vs-rest model over unscaled features, and its version."""

    version: int
    model: LinearModel


def get_latest_version_in_stage(
    versions: DataFrame, weights: DataFrame, stage: str
) -> int | None:
    """Return the highest version in `stage` that has weights, or None."""
    eligible_df = versions.filter(F.col("stage") == stage).join(
        weights, "model_version", "left_semi"
    )
    return eligible_df.agg(F.max("model_version")).first()[0]


def load_model_in_stage(
    spark: SparkSession, data_dir: str, stage: str
) -> RegisteredModel | None:
    """Load the latest model in `stage` that has weights, collecting only that version's weights."""
    weights = load_table(spark, data_dir, "model_weights")
    versions = load_table(spark, data_dir, "model_versions").filter(
        F.col("stage") == stage
    )
    coefficients_df = build_coefficient_table(
        weights.join(versions, "model_version", "left_semi")
    )
    latest = coefficients_df.orderBy(F.desc("model_version")).first()
    return latest and RegisteredModel(
        latest[0], LinearModel(_get_feature_names(weights), latest[1])
    )


def build_coefficient_table(weights: DataFrame) -> DataFrame:
    """Return a row per `model_version` with a `coefficients` map of class to [intercept, *weights]."""
    values = F.array(
        "intercept", *[f"w_{name}" for name in _get_feature_names(weights)]
    )
    by_class = F.map_from_entries(F.collect_set(F.struct("class_id", values)))
    return weights.groupBy("model_version").agg(by_class.alias("coefficients"))


def collect_class_ids(weights: DataFrame, known_classes: Sequence[int]) -> list[int]:
    """Return the sorted union of `known_classes` and the class ids of all versions."""
    class_rows = weights.select("class_id").distinct().collect()
    return sorted({*known_classes, *[row.class_id for row in class_rows]})


def score_by_version(
    df: DataFrame, weights: DataFrame, classes: Sequence[int]
) -> DataFrame:
    """Score rows that were already joined with `build_coefficient_table(weights)`."""
    by_class = {label: F.col("coefficients")[label] for label in classes}
    return score_linear(df, _get_feature_names(weights), by_class).drop("coefficients")


def _get_feature_names(weights: DataFrame) -> list[str]:
    return [
        name.removeprefix("w_") for name in weights.columns if name.startswith("w_")
    ]
