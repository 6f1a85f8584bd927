"""Validation of JSON scoring requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.functions.columns import all_of, with_column_evaluated_once
from featurelab.functions.numeric import parse_decimal
from featurelab.functions.strict_json import (
    as_numeric_string,
    get_field,
    replace_nulls_with_true,
)
from featurelab.operators.parsing import with_json_object
from featurelab.schemas import FLOWER_MEASURES

_EMPTY_BODY_PATTERN = r"\A(?:\s*+|[ \t\r\n]*+\{[ \t\r\n]*+\}[ \t\r\n]*+)\z"


def validate_records(
    requests: DataFrame, fields: Sequence[str] = FLOWER_MEASURES
) -> DataFrame:
    """Replace `body` with `error` and the required numeric `fields`, which are null on error.

    The error is the first that applies: 'empty', 'malformed' (not one strict JSON object),
    'missing_field' or 'bad_value' (neither a finite number nor a string that parses as one).
    """
    body = F.col("body")
    record = F.col("_record")
    numbers = F.col("_numbers")
    preprocessed = requests.withColumn("_text", replace_nulls_with_true(body))
    parsed = with_json_object(preprocessed, "_record", "_text", fields)
    values = [
        parse_decimal(as_numeric_string(get_field(record, name))).alias(name)
        for name in fields
    ]
    has_all_fields = all_of(get_field(record, name).isNotNull() for name in fields)
    is_valid = all_of(numbers[name].isNotNull() for name in fields)
    error = (
        F.when(is_valid, None)
        .when(body.isNull() | body.rlike(_EMPTY_BODY_PATTERN), "empty")
        .when(record.isNull(), "malformed")
        .when(~has_all_fields, "missing_field")
        .otherwise("bad_value")
    )
    return with_column_evaluated_once(parsed, "_numbers", F.struct(*values)).select(
        *[name for name in requests.columns if name != "body"],
        error.alias("error"),
        *[F.when(is_valid, numbers[name]).alias(name) for name in fields],
    )
