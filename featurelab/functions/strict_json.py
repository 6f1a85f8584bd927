"""Strict RFC 8259 parsing of JSON objects that preserves each field's JSON type.

The input is preprocessed to work around three limitations of `from_json`:

- With a string schema, `7` and `"7"` are indistinguishable, so a space is inserted after every
  double quote. Outside a string it is insignificant whitespace, while strings become the only
  values that start with a space. Parsing the fields as variants would cost three times as much.
- It ignores trailing content after the first value. The input is therefore wrapped in an array
  and followed by a sentinel, which is the second element only if the input is exactly one value.
  The input cannot spoof the sentinel, because all its field names start with a space.
- It rejects very long field names, and the limit is not configurable. No requested field has
  such a name, so these names are replaced with empty strings.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
_MARKER = " "
_UNICODE_QUOTE_ESCAPE = "\\u0022"
_UNICODE_QUOTE_ESCAPE_PATTERN = r"(?<!\\)((?:\\\\)*+)\\u0022"

_FIELD_NAME_LENGTH_LIMIT = 10_000
_VALID_CHAR_PATTERN = r'[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4}'
# Matches each JSON string and captures its content, unless it is an oversized field name.
_STRING_PATTERN = rf'"(?:(?:{_VALID_CHAR_PATTERN}){{{_FIELD_NAME_LENGTH_LIMIT},}}+(?="\s*+:)|((?:[^"\\]++|\\.)*+))("?)'


def replace_nulls_with_true(text: Column) -> Column:
    """Replace null field values with `true`, so that only missing fields parse as null.

    This does not affect whether the JSON is valid, but may alter strings that contain a colon.
    """
    replaced = F.regexp_replace(text, r"(:\s*+)null", "$1true")
    return F.when(text.contains("null"), replaced).otherwise(text)


def blank_long_field_names(text: Column) -> Column:
    """Replace oversized field names with empty strings."""
    shortened = F.regexp_replace(text, _STRING_PATTERN, '"$1$2')
    return F.when(F.octet_length(text) > _FIELD_NAME_LENGTH_LIMIT, shortened).otherwise(
        text
    )


def parse_envelope(text: Column, fields: Sequence[str]) -> Column:
    """Parse the JSON once into an envelope struct, which `extract_object` unwraps."""
    # Normalize escaped quotes so that each gets a marker that can be removed later.
    replaced = F.regexp_replace(text, _UNICODE_QUOTE_ESCAPE_PATTERN, r'$1\\"')
    normalized = F.when(text.contains(_UNICODE_QUOTE_ESCAPE), replaced).otherwise(text)
    marked = F.replace(normalized, F.lit('"'), F.lit(f'"{_MARKER}'))
    fields_ddl = "".join(f"`{_MARKER}{name}` string, " for name in fields)
    return F.from_json(
        F.concat(F.lit('{"items":['), marked, F.lit(',{"is_end":true}]}')),
        f"items array<struct<{fields_ddl}is_end boolean>>, unreadable string",
        _PARSER_OPTIONS,
    )


def extract_object(envelope: Column) -> Column:
    """Return the parsed object for `get_field`, or null if the input is not exactly one object."""
    items = envelope["items"]
    return F.when(
        envelope["unreadable"].isNull() & F.get(items, 1)["is_end"], F.get(items, 0)
    )


def get_field(json_object: Column, name: str) -> Column:
    """Return a raw field for the `as_*` functions, or null if it is missing or null.

    For duplicate keys, the last value is returned.
    """
    return json_object[f"{_MARKER}{name}"]


def as_integer(field: Column) -> Column:
    """Cast an integer literal to bigint; null on overflow or other values like `7.0` or `"7"`."""
    return F.when(~field.startswith(_MARKER), field.try_cast("bigint"))


def as_number(field: Column) -> Column:
    """Cast a JSON number to double; return null for other values, such as `true` or `"7"`."""
    # The parser serializes a number that overflows a double as a quoted infinity.
    return F.when(
        ~field.startswith(_MARKER), F.btrim(field, F.lit('"')).try_cast("double")
    )


def as_string(field: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    unmarked = F.replace(F.substr(field, F.lit(2)), F.lit(f'"{_MARKER}'), F.lit('"'))
    return F.when(field.startswith(_MARKER), unmarked)


def as_numeric_string(field: Column) -> Column:
    """Strip any leading marker, so both JSON numbers and numeric strings yield numeric text."""
    return F.substr(field, field.startswith(_MARKER).cast("int") + 1)
