"""Ordinal encoders and scalers that are fitted on historical clicks, saved and applied to new data."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators.cleaning import keep_valid_measures
from featurelab.operators.encoding import (
    DICTIONARY_SCHEMA,
    build_code_lookups,
    fit_codes,
    fit_new_codes,
)
from featurelab.operators.joins import join_lookups, fits_broadcast
from featurelab.operators.profiling import compute_drift
from featurelab.operators.scaling import Scaler
from featurelab.plans.clicks.cleaning import load_cleaned_clicks
from featurelab.plans.clicks.features import with_interactions
from featurelab.schemas import (
    BIGINT,
    CLICK_CATEGORIES,
    CLICK_KEY,
    CLICK_MEASURES,
    STRING,
    schema_of,
)
from featurelab.sources import files
from featurelab.sources.appends import AppendOnlyTable
from featurelab.sources.tables import load_table, scan_parquet, write_parquet
from featurelab.sources.workspace import new_scratch_path, stage

# Exclusive end of the fitting period, for queries that split clicks by time.
FIT_CUTOFF = datetime(2024, 10, 1, tzinfo=UTC)

ENCODER_INPUTS = (*CLICK_MEASURES, *CLICK_CATEGORIES)
ENCODED_COLUMNS = (
    *[f"{name}_idx" for name in CLICK_CATEGORIES],
    *[f"{name}_norm" for name in CLICK_MEASURES],
)


@dataclass(frozen=True)
class ClickEncoder:
    """The saved category codes and scaling ranges that a model was trained with."""

    dictionary: DataFrame
    dictionary_is_small: bool
    scaler: Scaler

    @classmethod
    def fit(cls, clicks_df: DataFrame, path: str) -> "ClickEncoder":
        """Fit on cleaned, materialized clicks, save to `path` and return the reloaded encoder."""
        write_parquet(fit_codes(clicks_df, CLICK_CATEGORIES), f"{path}/codes")
        scaler = Scaler.fit(clicks_df, CLICK_MEASURES)
        files.write_json(
            clicks_df.sparkSession, f"{path}/ranges.json", scaler.to_json()
        )
        return cls.load(clicks_df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClickEncoder":
        """Load an encoder saved by `fit`."""
        scaler = Scaler.from_json(files.read_json(spark, f"{path}/ranges.json"))
        dictionary_df = scan_parquet(spark, f"{path}/codes", DICTIONARY_SCHEMA)
        return cls(dictionary_df, fits_broadcast(dictionary_df), scaler)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `ENCODED_COLUMNS`. Unseen categories get a null code, and measures are not clipped."""
        return self.scaler.minmax_scale(self.with_codes(df))

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add only the category codes."""
        lookups = build_code_lookups(
            self.dictionary, df, CLICK_CATEGORIES, self.dictionary_is_small
        )
        return join_lookups(df, *lookups)


class CategoryIndexStore:
    """Append-only category dictionaries, in which assigned codes never change."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]) -> None:
        schema = schema_of(
            column_name=STRING, value_text=STRING, code=BIGINT, added_by=STRING
        )
        self._table = AppendOnlyTable(spark, path, schema)
        self._columns = columns

    def read(self) -> DataFrame:
        """Return all entries, with the source of each in `added_by`."""
        return self._table.read()

    def extend(self, df: DataFrame, source: str) -> None:
        """Assign the next available codes to unseen values. Idempotent per source."""
        new_entries_df = fit_new_codes(self.read(), df, self._columns)
        self._table.append(new_entries_df.withColumn("added_by", F.lit(source)), source)


def ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save value-ordered dictionaries for devices, categories, users and products."""
    columns = (*CLICK_CATEGORIES, "user_id", "product_id")
    dictionary_df = fit_codes(load_cleaned_clicks(spark, data_dir, columns), columns)
    return write_parquet(dictionary_df, new_scratch_path(spark, "ordinal-codes"))


def extend_ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add codes for values found only in live events, preserving the existing click log codes.

    Refitting would renumber the values in order, and so break every model trained on the old codes.
    """
    columns = (*CLICK_CATEGORIES, "product_id")
    index_store = CategoryIndexStore(
        spark, new_scratch_path(spark, "code-book"), columns
    )
    index_store.extend(load_cleaned_clicks(spark, data_dir, columns), "click_log")
    index_store.extend(load_table(spark, data_dir, "click_events"), "click_events")
    return (
        index_store.read()
        .withColumn("is_new", F.col("added_by") == "click_events")
        .drop("added_by")
    )


def transform_later_clicks(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIT_CUTOFF
) -> DataFrame:
    """Fit the encoder on clicks before `cutoff` and transform the clicks at or after it."""
    clicks_df = load_cleaned_clicks(spark, data_dir, [*CLICK_KEY, *ENCODER_INPUTS])
    train_df = stage(
        clicks_df.filter(F.col("click_ts") < cutoff).select(*ENCODER_INPUTS)
    )
    encoder = ClickEncoder.fit(train_df, new_scratch_path(spark, "click-encoder"))
    encoded_df = with_interactions(
        encoder.transform(clicks_df.filter(F.col("click_ts") >= cutoff))
    )
    return encoded_df.drop(*ENCODER_INPUTS)


def event_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-measure drift between live events and the clicks the scaler was fitted on.

    A large `mean_shift`, or many values outside the fitted range, means the scaler should be refit.
    All valid event rows are counted, including redelivered duplicates.
    """
    scaler = Scaler.fit(
        load_cleaned_clicks(spark, data_dir, CLICK_MEASURES), CLICK_MEASURES
    )
    return compute_drift(
        scaler, keep_valid_measures(load_table(spark, data_dir, "click_events"))
    )
