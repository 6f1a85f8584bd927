"""JSON column parsing that evaluates the parser exactly once per row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.functions.columns import with_column_evaluated_once
from featurelab.functions.strict_json import (
    extract_object,
    parse_envelope,
    blank_long_field_names,
)


def with_json_object(
    df: DataFrame, name: str, json_col: str, fields: Sequence[str]
) -> DataFrame:
    """Parse `fields` from `json_col` into column `name`; null if it is not a strict JSON object."""
    sanitized = df.withColumn(name, blank_long_field_names(F.col(json_col)))
    envelopes = with_column_evaluated_once(
        sanitized, name, parse_envelope(F.col(name), fields)
    )
    return with_column_evaluated_once(envelopes, name, extract_object(F.col(name)))
