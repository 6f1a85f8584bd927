"""Stream deduplication without a watermark, so duplicates are dropped however late they arrive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from featurelab.operators.cleaning import keep_valid_measures
from featurelab.schemas import DOUBLE, EVENT_SCHEMA, TIMESTAMP

# Maximum number of tasks that one key is spread across in the first deduplication stage.
_N_SALTS = 256


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Emit one unmodified row per key, in the micro-batch where the key first appears.

    The state store holds only keys, hashed with SHA-256 unless all fields are integers or
    timestamps. A client stuck in a retry loop could create a hot key and overload one task, so
    deduplication runs in two stages: first salted by input partition, then by key alone.
    """
    fields = [stream.schema[name] for name in keys or stream.columns]
    key = F.struct(*[_normalize_key_field(field).alias(field.name) for field in fields])
    if not all(
        isinstance(f.dataType, IntegralType) or f.dataType == TIMESTAMP for f in fields
    ):
        key = F.unhex(F.sha2(F.to_json(key), 256))
    salted = stream.withColumns(
        {"_key": key, "_salt": F.spark_partition_id() % _N_SALTS}
    )
    return (
        salted.dropDuplicates(["_key", "_salt"])
        .dropDuplicates(["_key"])
        .select(stream.columns)
    )


def deduplicate_valid_events(events: DataFrame) -> DataFrame:
    """Keep events with valid measures and drop duplicates that differ only in arrival time."""
    return deduplicate_stream(keep_valid_measures(events).select(*EVENT_SCHEMA.names))


def _normalize_key_field(field: StructField) -> Column:
    """Normalize a key field so that it serializes losslessly and -0.0 matches 0.0."""
    if field.dataType == TIMESTAMP:
        return F.unix_micros(field.name)
    return F.col(field.name) + 0.0 if field.dataType == DOUBLE else F.col(field.name)
