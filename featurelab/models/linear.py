"""Linear classifiers, scored with native column expressions on batch or streaming DataFrames."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.scores import scaled_sigmoid, sum_non_null
from featurelab.operators.scaling import Scaler
from featurelab.sources import files

MODEL_FILE = "model.json"


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier that stores, per class, an intercept followed by a weight per feature.

    Probabilities are the normalized sigmoids of the margins, or their softmax if `joint`. With a
    `scaler`, the weights apply to standardized features, but the model takes raw ones as input.
    With `class_names`, class `k` maps to the name at that index, and predictions are names.
    """

    features: Sequence[str]
    coefficients: Mapping[int, Sequence[float]]
    joint: bool = False
    scaler: Scaler | None = None
    class_names: Sequence[str] | None = None

    @property
    def classes(self) -> list[int]:
        """The classes, in the order of `class_scores`."""
        return sorted(self.coefficients)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `class_scores`, `prediction` and `confidence`; nulls where a feature is null."""
        scored_df = score_with_models(df, [self], F.lit(0))
        if self.class_names is None:
            return scored_df
        class_names = _array_literal(self.class_names, "array<string>")
        return scored_df.withColumn(
            "prediction", F.get(class_names, F.col("prediction"))
        )

    def for_standardized_rows(self) -> "LinearModel":
        """Return a copy without the scaler, for input that is already standardized."""
        return replace(self, scaler=None)

    def raw_coefficients(self, label: int) -> list[float]:
        """Return a class's coefficients on the original, unstandardized feature scale."""
        intercept, *weights = self.coefficients[label]
        if self.scaler is None:
            return [intercept, *weights]
        stats = [self.scaler.spreads[name] for name in self.features]
        weights = [
            w / s.sd_value if s.sd_value else 0.0 for w, s in zip(weights, stats)
        ]
        return [
            intercept - sum(w * s.mean_value for w, s in zip(weights, stats) if w),
            *weights,
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the coefficients together with the feature order and the scaler."""
        payload = {
            "features": list(self.features),
            "coefficients": {
                label: list(row) for label, row in self.coefficients.items()
            },
            "joint": self.joint,
            "scaler": self.scaler and self.scaler.to_json(),
            "class_names": self.class_names,
        }
        files.write_json(spark, f"{folder}/{MODEL_FILE}", payload)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModel":
        """Load a model written by `save`."""
        payload = files.read_json(spark, f"{folder}/{MODEL_FILE}")
        coefficients = {
            int(label): row for label, row in payload["coefficients"].items()
        }
        scaler = payload["scaler"] and Scaler.from_json(payload["scaler"])
        class_names = payload.get("class_names")
        return cls(
            payload["features"], coefficients, payload["joint"], scaler, class_names
        )


class ClassFitResult(NamedTuple):
    """The training summary for one class."""

    n_positive: int
    objective: float
    iterations: int


class LinearFitResult(NamedTuple):
    """A fitted model and the training summary for each of its classes."""

    model: LinearModel
    outcomes: Mapping[int, ClassFitResult]


def score_with_models(
    df: DataFrame,
    models: Sequence[LinearModel],
    model_index: Column,
    classes: Sequence[int] | None = None,
) -> DataFrame:
    """Score each row with `models[model_index]`, as `LinearModel.transform` does with one model.

    The models must have the same features. `class_scores` is ordered by `classes` (by default those
    of all models) and is null for a class that the row's model lacks. A null index yields nulls.
    """
    classes = classes or sorted({label for model in models for label in model.classes})

    def get_coefficients(label: int) -> Column:
        by_model = [
            m.raw_coefficients(label) if label in m.coefficients else None
            for m in models
        ]
        return F.get(_array_literal(by_model, "array<array<double>>"), model_index)

    joint_indices = [position for position, model in enumerate(models) if model.joint]
    by_class = {label: get_coefficients(label) for label in classes}
    return score_linear(
        df,
        models[0].features,
        by_class,
        model_index.isin(joint_indices) if joint_indices else None,
    )


def score_linear(
    df: DataFrame,
    features: Sequence[str],
    coefficients: Mapping[int, Column],
    is_joint: Column | None = None,
) -> DataFrame:
    """Score rows using an [intercept, *weights] array per class; a missing class scores null."""

    def compute_margin(class_coefficients: Column) -> Column:
        terms = (
            F.get(class_coefficients, i) * F.col(name)
            for i, name in enumerate(features, 1)
        )
        return sum(terms, start=F.get(class_coefficients, 0))

    def to_unnormalized_prob(margin: Column) -> Column:
        one_vs_rest = scaled_sigmoid(margin, max_margin)
        return (
            one_vs_rest
            if is_joint is None
            else F.when(is_joint, F.exp(margin - max_margin)).otherwise(one_vs_rest)
        )

    # Use array functions. Unrolling these steps for a dozen classes would generate a single method
    # that is too large for the JVM to JIT-compile, and many times slower.
    max_margin = F.col("_top")
    n_classes = len(coefficients)
    probabilities = F.zip_with(
        "_weights", F.array_repeat("_total", n_classes), F.try_divide
    )
    argmax = (F.array_position("_margins", max_margin) - 1).cast("int")
    return (
        df.withColumn("_margins", F.array(*map(compute_margin, coefficients.values())))
        .withColumn("_top", F.array_max("_margins"))
        .withColumn("_weights", F.transform("_margins", to_unnormalized_prob))
        .withColumn(
            "_total", sum_non_null([F.get("_weights", i) for i in range(n_classes)])
        )
        .select(
            *df.columns,
            probabilities.alias("class_scores"),
            F.get(F.lit(list(coefficients)), argmax).alias("prediction"),
            F.try_divide(F.array_max("_weights"), "_total").alias("confidence"),
        )
    )


def score_with_all_models(
    df: DataFrame, models: Sequence[LinearModel], classes: Sequence[int] | None = None
) -> DataFrame:
    """Score every row with every model in one pass; `model_index` identifies the model."""
    exploded_df = df.withColumn(
        "model_index", F.explode(F.lit(list(range(len(models)))))
    )
    # With a single model, a constant index avoids a per-row coefficient lookup.
    model_index = F.col("model_index") if len(models) > 1 else F.lit(0)
    return score_with_models(exploded_df, models, model_index, classes)


def class_index(name: Column, class_names: Sequence[str]) -> Column:
    """Return the index of `name` in `class_names`, or `len(class_names)` for an unknown name."""
    position = F.array_position(_array_literal(class_names, "array<string>"), name)
    return F.pmod(position - 1, F.lit(len(class_names) + 1)).cast("int")


def _array_literal(values: Sequence, data_type: str) -> Column:
    """Build an array literal from JSON, so a list of any length is sent to the JVM in one call."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
