"""End-to-end pipeline that refreshes the feature table from the event topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurelab.functions.columns import all_of
from featurelab.operators.cleaning import clean, dedupe_by_key
from featurelab.operators.upserts import UpsertTable
from featurelab.plans.clicks.features import (
    FEATURE_INPUTS,
    build_features,
    write_features,
)
from featurelab.schemas import (
    BIGINT,
    CLICK_SCHEMA,
    CLICK_KEY,
    MESSAGE_SCHEMA,
    STRING,
    schema_of,
)
from featurelab.session import (
    ZSTD_PARQUET_SETTINGS,
    TIMESTAMP_MICROS_SETTINGS,
    task_sizing_for,
    using_settings,
)
from featurelab.sources.appends import AppendOnlyTable
from featurelab.sources.tables import load_table, stream_table
from featurelab.streaming.messages import (
    MESSAGE_POSITION_COLUMNS,
    parse_and_validate_clicks,
)
from featurelab.streaming.runner import StreamRun

# Ordering used to pick the latest message per click key. Null for rows from the click log.
_MERGE_ORDER_COLUMNS = ("broker_ts", *MESSAGE_POSITION_COLUMNS)

_HISTORY_SCHEMA = StructType(
    [*CLICK_SCHEMA, *[MESSAGE_SCHEMA[name] for name in _MERGE_ORDER_COLUMNS]]
)
_REJECTED_SCHEMA = schema_of(
    **dict.fromkeys(MESSAGE_POSITION_COLUMNS, BIGINT), reason=STRING
)


def refresh_features(
    click_log: DataFrame, messages: DataFrame, run: StreamRun
) -> DataFrame:
    """Upsert pending messages into the `history` table, then rebuild and return `features`.

    The history is bootstrapped from the cleaned `click_log`, which later runs do not reread. A
    valid message is upserted unless a later one with the same click key was already merged;
    invalid messages go to `rejected`. A single click can change a scaling range or a category
    encoding and so affect every row, which is why the feature table is fully rebuilt.
    """
    spark = messages.sparkSession
    history = UpsertTable(
        spark, f"{run.output}/history", _HISTORY_SCHEMA, CLICK_KEY, time_key="click_ts"
    )
    rejected = AppendOnlyTable(spark, f"{run.output}/rejected", _REJECTED_SCHEMA)
    is_valid = F.col("reason").isNull()
    is_from_log = all_of(F.col(name).isNull() for name in _MERGE_ORDER_COLUMNS)

    def upsert_clicks(batch: DataFrame, batch_label: str) -> bool:
        if history.has(batch_label):
            return False
        clicks = batch.filter(is_valid).select(_HISTORY_SCHEMA.names)
        with task_sizing_for(clicks):
            # Any message supersedes a click log row, so most of the history can skip the join.
            existing = history.rows_for(
                clicks.select(*CLICK_KEY).distinct(), among=~is_from_log
            )
            candidates = clicks.unionByName(existing)
            latest = dedupe_by_key(
                candidates, CLICK_KEY, [*map(F.desc, _MERGE_ORDER_COLUMNS)]
            )
            return history.upsert(latest, batch_label)

    def append_rejected(batch: DataFrame, batch_label: str) -> bool:
        return rejected.append(batch.filter(~is_valid), batch_label)

    def get_current_clicks(versions: DataFrame) -> DataFrame:
        return history.current(versions).select(*FEATURE_INPUTS)

    with using_settings(spark, ZSTD_PARQUET_SETTINGS | TIMESTAMP_MICROS_SETTINGS):
        initial_clicks = click_log.select(CLICK_SCHEMA.names)
        history.load(
            initial_clicks, lambda raw: clean(raw).to(_HISTORY_SCHEMA), "click-log"
        )
        run.execute(
            parse_and_validate_clicks(messages).select(
                *_HISTORY_SCHEMA.names, "reason"
            ),
            upsert_clicks,
            append_rejected,
        )
        versions = history.versions()
        with task_sizing_for(versions):
            features = build_features(versions, get_current_clicks).rows
            return write_features(features, f"{run.output}/features")


def refresh_features_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's clicks into the cleaned click log and return the resulting features."""
    messages = stream_table(spark, data_dir, "click_messages")
    run = StreamRun.in_workspace(spark, "feature-refresh")
    return refresh_features(load_table(spark, data_dir, "click_log"), messages, run)
