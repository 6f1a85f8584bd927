"""A model that predicts above-average spend from click features."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.scores import sigmoid
from featurelab.models.linear import LinearModel
from featurelab.models.logistic import fit_logistic
from featurelab.operators.joins import Lookup, join_lookups, prune_lookups, write_lookup
from featurelab.plans.clicks.cleaning import clean_columns
from featurelab.plans.clicks.encoders import ENCODER_INPUTS, FIT_CUTOFF, ClickEncoder
from featurelab.schemas import CLICK_KEY, LABEL_COL
from featurelab.session import ZSTD_PARQUET_SETTINGS, using_settings
from featurelab.sources import files
from featurelab.sources.tables import load_table
from featurelab.sources.workspace import new_scratch_path, stage

GROUP_KEYS = ("user_id", "product_id", "device_type_idx", "product_category_idx")
MODEL_INPUTS = (
    "click_duration_norm",
    "page_views_norm",
    "log_duration",
    "log_views",
    *[
        f"{key}_{suffix}"
        for key in GROUP_KEYS
        for suffix in ("odds_lift", "spend_lift")
    ],
)

# Smoothing pseudocount: shrinks groups with few clicks toward the global average.
_PRIOR_CLICKS = 3.0


@dataclass(frozen=True)
class SpendFeatures:
    """Target-encoded features from saved spend history per user, product, device and category."""

    encoder: ClickEncoder
    histories: list[Lookup]
    high_share: float

    @classmethod
    def fit(cls, clicks_df: DataFrame, model_dir: str) -> "SpendFeatures":
        """Fit on cleaned, materialized clicks, save to `model_dir`, and return a reloaded copy."""
        encoder = ClickEncoder.fit(clicks_df, model_dir)
        is_high_spend = _is_high_spend(encoder)
        history_agg = F.struct(
            F.count("*").alias("n_rows"),
            F.count_if(is_high_spend).alias("n_high"),
            F.sum("purchase_amt").alias("spend"),
        )
        for key in GROUP_KEYS:
            input_df = (
                clicks_df if key in clicks_df.columns else encoder.transform(clicks_df)
            )
            history_df = input_df.groupBy(key).agg(history_agg.alias(f"{key}_history"))
            write_lookup(history_df, [key], f"{model_dir}/{key}")
        high_share = clicks_df.agg(
            (F.count_if(is_high_spend) + 1) / (F.count("*") + 2)
        ).first()[0]
        files.write_json(
            clicks_df.sparkSession,
            f"{model_dir}/prior.json",
            {"high_share": high_share},
        )
        return cls.load(clicks_df.sparkSession, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SpendFeatures":
        """Load the encoder, history lookups and prior saved by `fit`."""
        prior = files.read_json(spark, f"{model_dir}/prior.json")
        lookups = [
            Lookup.measured(spark.read.parquet(f"{model_dir}/{k}"), [k])
            for k in GROUP_KEYS
        ]
        return cls(ClickEncoder.load(spark, model_dir), lookups, prior["high_share"])

    def transform(self, clicks_df: DataFrame, leave_own_out: bool = False) -> DataFrame:
        """Add the `MODEL_INPUTS` columns, using the global average for unseen users and products.

        Set `leave_own_out` on training data to use leave-one-out encoding and avoid target leakage.
        """
        row_stats = (
            F.lit(1),
            _is_high_spend(self.encoder).cast("int"),
            F.col("purchase_amt"),
        )
        mean_spend = _get_mean_spend(self.encoder)
        feature_exprs = {
            "log_duration": F.log1p("click_duration"),
            "log_views": F.log1p("page_views"),
        }
        for key in GROUP_KEYS:
            totals = [
                F.zeroifnull(f"{key}_history.{name}")
                for name in ("n_rows", "n_high", "spend")
            ]
            n_rows, n_high, spend = (
                [a - b for a, b in zip(totals, row_stats)] if leave_own_out else totals
            )
            smoothed_high = n_high / self.high_share + _PRIOR_CLICKS
            smoothed_low = (n_rows - n_high) / (1 - self.high_share) + _PRIOR_CLICKS
            feature_exprs[f"{key}_odds_lift"] = F.log(smoothed_high / smoothed_low)
            feature_exprs[f"{key}_spend_lift"] = F.log(
                (spend / mean_spend + _PRIOR_CLICKS) / (n_rows + _PRIOR_CLICKS)
            )
        # Large lookups require a shuffle, so join them first, before other columns widen the rows.
        encoded_df = self.encoder.with_codes(clicks_df)
        lookups = sorted(
            prune_lookups(self.histories, encoded_df),
            key=lambda lookup: lookup.is_small,
        )
        return self.encoder.scaler.minmax_scale(
            join_lookups(encoded_df, *lookups)
        ).withColumns(feature_exprs)


@dataclass(frozen=True)
class SpendModel:
    """A logistic regression model bundled with its fitted feature transformer."""

    features: SpendFeatures
    classifier: LinearModel

    @classmethod
    def fit(cls, clicks_df: DataFrame, model_dir: str) -> "SpendModel":
        """Train on cleaned, materialized clicks and save all scoring artifacts to `model_dir`."""
        if clicks_df.isEmpty():
            raise ValueError("there are no clicks to learn from")
        features = SpendFeatures.fit(clicks_df, model_dir)
        label = _is_high_spend(features.encoder).cast("int")
        train_df = features.transform(clicks_df, leave_own_out=True).withColumn(
            LABEL_COL, label
        )
        classifier = fit_logistic(train_df, MODEL_INPUTS, classes=[1])[0].model
        classifier.save(clicks_df.sparkSession, model_dir)
        return cls(features, classifier)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SpendModel":
        """Load the feature transformer and classifier saved by `fit`."""
        return cls(
            SpendFeatures.load(spark, model_dir), LinearModel.load(spark, model_dir)
        )

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add `score`, the probability of high spend. The `purchase_amt` column is optional."""
        intercept, *weights = self.classifier.coefficients[1]
        terms = (
            weight * F.col(name)
            for name, weight in zip(self.classifier.features, weights)
        )
        score = sigmoid(sum(terms, start=F.lit(intercept)))
        missing_cols = (
            {} if "purchase_amt" in df.columns else {"purchase_amt": F.lit(None)}
        )
        features_df = self.features.transform(df.withColumns(missing_cols))
        return features_df.select(*df.columns, score.alias("score"))

    def score(self, clicks_df: DataFrame) -> DataFrame:
        """Return each cleaned click's `high_spend` label and a `score` that ignores its amount."""
        labelled_df = clicks_df.withColumn(
            "high_spend", _is_high_spend(self.features.encoder)
        )
        return self.with_score(labelled_df).select(*CLICK_KEY, "high_spend", "score")


def _get_mean_spend(encoder: ClickEncoder) -> float:
    return encoder.scaler.spreads["purchase_amt"].mean_value


def _is_high_spend(encoder: ClickEncoder) -> Column:
    return F.col("purchase_amt") > _get_mean_spend(encoder)


def prepare_timestamped_clicks(raw_df: DataFrame) -> DataFrame:
    """Clean the columns the model uses and materialize the clicks with a non-null timestamp."""
    clicks_df = clean_columns(raw_df, [*CLICK_KEY, *ENCODER_INPUTS])
    with using_settings(raw_df.sparkSession, ZSTD_PARQUET_SETTINGS):
        return stage(clicks_df.filter(F.col("click_ts").isNotNull()))


def fit_on_past_clicks(
    clicks_df: DataFrame, model_dir: str, cutoff: datetime = FIT_CUTOFF
) -> SpendModel:
    """Train on `prepare_timestamped_clicks` rows before `cutoff` and save to `model_dir`."""
    return SpendModel.fit(clicks_df.filter(F.col("click_ts") < cutoff), model_dir)


def train_on_click_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIT_CUTOFF
) -> DataFrame:
    """Train the spend model on clicks before `cutoff` and score the clicks at or after it."""
    clicks_df = prepare_timestamped_clicks(load_table(spark, data_dir, "click_log"))
    model = fit_on_past_clicks(
        clicks_df, new_scratch_path(spark, "spend-model"), cutoff
    )
    return model.score(clicks_df.filter(F.col("click_ts") >= cutoff))
