"""Incrementally update the stored click table and user features."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurelab.operators.cleaning import clean, dedupe_by_key, keep_valid_measures
from featurelab.operators.joins import join_null_safe
from featurelab.operators.messages import with_click_columns
from featurelab.operators.summaries import Measure, AggregationSpec, count_of, sum_of
from featurelab.operators.upserts import UpsertTable, AggregateTable
from featurelab.plans.clicks.cleaning import clean_columns
from featurelab.schemas import (
    BIGINT,
    CLICK_SCHEMA,
    CLICK_CATEGORIES,
    CLICK_KEY,
    CLICK_MEASURES,
    DOUBLE,
    INT,
    STRING,
    schema_of,
)
from featurelab.sources.tables import load_table
from featurelab.sources.workspace import new_scratch_path, stage

# Timestamps that split the click log into backfill batches.
BACKFILL_BOUNDARIES = (
    datetime(2024, 7, 1, tzinfo=UTC),
    datetime(2025, 1, 1, tzinfo=UTC),
)


class ClickStore:
    """Table of cleaned clicks that accepts corrections from the event feed as upserts."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType([*CLICK_SCHEMA, *schema_of(merge_action=STRING)])
        self._table = UpsertTable(spark, path, schema, CLICK_KEY, time_key="click_ts")

    def read(self) -> DataFrame:
        """Return all clicks with their latest `merge_action`, or 'kept' if never upserted."""
        return self._table.read()

    def start_from(self, clicks: DataFrame) -> None:
        """Clean `clicks` and write them as the initial load. Subsequent calls are no-ops."""
        default_action = {"merge_action": F.lit("kept")}
        self._table.load(
            clicks, lambda raw_df: clean(raw_df).withColumns(default_action), "initial"
        )

    def merge(self, events: DataFrame, batch_id: str) -> None:
        """Upsert the latest valid event for each click key.

        Only the upserted rows are written, and only the affected days are read.
        """
        latest_first = [
            F.desc("producer_ts"),
            *map(F.asc_nulls_last, (*CLICK_MEASURES, *CLICK_CATEGORIES)),
        ]
        valid_events = with_click_columns(keep_valid_measures(events))
        latest_events = stage(
            dedupe_by_key(valid_events, CLICK_KEY, latest_first).select(
                CLICK_SCHEMA.names
            )
        )
        update_action = F.lit("updated").alias("merge_action")
        existing_keys = self._table.rows_for(latest_events).select(
            *CLICK_KEY, update_action
        )
        changes = join_null_safe(latest_events, existing_keys, CLICK_KEY).fillna(
            {"merge_action": "inserted"}
        )
        self._table.upsert(changes, batch_id)


class UserFeatureStore:
    """Per-user aggregates, updated from batches of raw clicks without reprocessing history.

    Batches are cleaned independently, so a click key must not appear in more than one batch.
    Non-overlapping time ranges guarantee this.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = schema_of(
            user_id=BIGINT,
            views=BIGINT,
            spend=DOUBLE,
            n_rows=BIGINT,
            n_clicks=BIGINT,
            n_deliveries=INT,
        )
        measures = {
            "views": sum_of("page_views"),
            "spend": sum_of("purchase_amt"),
            "n_rows": count_of(),
            "n_clicks": count_of("click_ts"),
            "n_deliveries": Measure(F.lit(1), F.sum),
        }
        self._table = AggregateTable(
            spark, path, AggregationSpec(["user_id"], measures), schema
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> bool:
        """Merge a batch into the aggregates, or return False if `batch_id` was already applied."""
        return self._table.add(
            clean_columns(batch_df, [*CLICK_KEY, *CLICK_MEASURES]), batch_id
        )

    def read(self) -> DataFrame:
        """Return the current features for every user."""
        return self._table.read().select(
            "user_id",
            F.col("views").alias("user_total_views"),
            (F.col("spend") / F.col("n_rows")).alias("user_avg_purchase"),
            F.col("n_clicks").alias("user_click_count"),
            F.col("n_deliveries").cast("int"),
        )


def merge_events_into_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned clicks, upsert new and corrected ones from events, and return the table."""
    store = ClickStore(spark, new_scratch_path(spark, "click-store"))
    store.start_from(load_table(spark, data_dir, "click_log"))
    store.merge(load_table(spark, data_dir, "click_events"), "click_events")
    return store.read()


def incremental_user_features(
    spark: SparkSession,
    data_dir: str,
    boundaries: Sequence[datetime] = BACKFILL_BOUNDARIES,
) -> DataFrame:
    """Backfill user features one time range at a time, with null timestamps in the last batch."""
    store = UserFeatureStore(spark, new_scratch_path(spark, "user-features"))
    remaining = load_table(spark, data_dir, "click_log")
    click_ts = F.col("click_ts")
    for end_ts in sorted(boundaries):
        store.apply(
            remaining.filter(click_ts < end_ts), f"until-{end_ts:%Y%m%dT%H%M%S}"
        )
        remaining = remaining.filter(click_ts.isNull() | (click_ts >= end_ts))
    store.apply(remaining, "remainder")
    return store.read()
