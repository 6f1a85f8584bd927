"""Tests for JSON and CSV parsing against Python reference parsers on hand-written and fuzzed input.

All request bodies, messages and CSV lines are synthetic, and most are intentionally corrupted.
"""

import json
import math
import random
import re

from pyspark.sql import functions as F
from featurelab.operators.messages import decode_events, encode_events
from featurelab.operators.requests import validate_records
from featurelab.schemas import DOUBLE, EVENT_SCHEMA, INT, STRING, TIMESTAMP
from featurelab.sources.tables import load_table
from tests.support import (
    assert_same_rows,
    make_df,
    physical_plan,
    collect_records,
    tuples,
    utc,
)

DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
EDGE_CASE_VALUES = [
    *[
        "7",
        "-0",
        "7.0",
        "7e0",
        "1e999",
        "-1e999",
        "1e-999",
        "2147483648",
        "9223372036854775808",
    ],
    *[
        "true",
        "null",
        "[7]",
        '{"k": 1, "k": 2}',
        "NaN",
        "Infinity",
        "07",
        "7.",
        "+7",
        "'7'",
    ],
    *[
        '"7"',
        '" 7"',
        '"7 "',
        '""',
        '" "',
        '"NaN"',
        '"Infinity"',
        '"1e999"',
        '"6.3e0"',
        '"true"',
    ],
    *[
        r'"a\" b"',
        r'"\""',
        r'"\\"',
        r'"\u0022 "',
        r'"\\u0022 "',
        r'"\\\u0022"',
        r'"\u005cu0022 "',
    ],
    *[
        r'"\ud83d\ude00"',
        r'"\q"',
        '"\t"',
        '"手机"',
        '"2025-02-01 00:00:06"',
        r'"\u0037"',
    ],
    *[
        r'"\u0022\u0022 "',
        r'"\\\\\u0022\\\u0022"',
        "1" + "0" * 30,
        "0.1234567890123456789012",
    ],
]
EDGE_CASE_DOCUMENTS = [
    *[
        "",
        " \n",
        "{}",
        " { } ",
        "[]",
        "null",
        "7",
        '"x"',
        "{} {}",
        "{}]}",
        "{},{}",
        "\ufeff{}",
    ],
    *[
        '{"a": 1,}',
        '{"a": 1} x',
        '{"data": [1,2,3]}',
        '[{"a": 1, "b": 2}]',
        "{/**/}",
        "{}\0",
    ],
    *[
        '{},{"is_end":true}]}',
        '{}],"items":[{}',
        '{"A": 1, "b": 2}',
        '{" a": 1, "b": 2}',
    ],
    *[r'{"\u0061": 1, "b": 2}', '{"x": {"a": 1}, "b": 2}', '\n{\r\n"b":\t2, "a": 1}\n'],
]


def corrupt_text(text, rng, alphabet):
    position = rng.randrange(len(text))
    return (
        text[:position]
        + rng.choice(["", *alphabet])
        + text[position + rng.randrange(2) :]
    )


def make_json_documents(first_key, second_key):
    """Build two-field JSON objects with an edge-case value, duplicate key or random corruption."""
    rng = random.Random(1)
    base_docs = [
        f'{{"{first_key}": {value}, "{second_key}": 2}}' for value in EDGE_CASE_VALUES
    ]
    duplicate_key_docs = [
        f'{{"{first_key}": 1, "{second_key}": 2, "{first_key}": {value}}}'
        for value in EDGE_CASE_VALUES
    ]
    corrupted_docs = [
        corrupt_text(rng.choice(base_docs), rng, '"\\{}[],: e.') for _ in range(300)
    ]
    return base_docs + duplicate_key_docs + corrupted_docs


def parse_strict_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def to_finite_float(value):
    is_number = (
        type(value) in (int, float)
        or isinstance(value, str)
        and DECIMAL_PATTERN.fullmatch(value)
    )
    return float(value) if is_number and math.isfinite(float(value)) else None


def expected_request(body):
    record = parse_strict_json_object(body or "")
    if not (body or "").strip() or record == {}:
        return "empty", None, None
    if record is None:
        return "malformed", None, None
    if not {"a", "b"} <= record.keys():
        return "missing_field", None, None
    numbers = to_finite_float(record["a"]), to_finite_float(record["b"])
    return ("bad_value", None, None) if None in numbers else (None, *numbers)


def expected_field(value, data_type):
    if data_type == TIMESTAMP:
        try:
            return utc(value) if f"{utc(value):%Y-%m-%d %H:%M:%S}" == value else None
        except (TypeError, ValueError):
            return None
    if data_type == STRING:
        return value if isinstance(value, str) else None
    if data_type == DOUBLE:
        return float(value) if type(value) in (int, float) else None
    limit = 2**31 if data_type == INT else 2**63
    return value if type(value) is int and -limit <= value < limit else None


def test_request_validation_matches_strict_json_parser(spark):
    bodies = [None, *EDGE_CASE_DOCUMENTS, *make_json_documents("a", "b")]
    requests = make_df(
        spark, "text string, body string", [(body, body) for body in bodies]
    )
    result = collect_records(validate_records(requests, ["a", "b"]))
    assert len(result) == len(bodies)
    for row in result:
        assert (row["error"], row["a"], row["b"]) == expected_request(row["text"]), row[
            "text"
        ]


def test_message_decoding_matches_strict_json_parser(spark):
    field_names = [
        "user_id",
        "device_type",
        "purchase_amt",
        "page_views",
        "business_ts",
    ]
    payloads = [
        *EDGE_CASE_DOCUMENTS,
        *[
            text
            for name in field_names
            for text in make_json_documents(name, "event_id")
        ],
    ]
    # Skip unpaired surrogates: they cannot be encoded as UTF-8, so they have no expected value.
    payloads = [
        text for text in payloads if "\\ud" not in repr(parse_strict_json_object(text))
    ]
    messages = make_df(
        spark, "msg_value binary", [(text.encode(),) for text in payloads]
    )
    result = collect_records(decode_events(messages))
    assert len(result) == len(payloads)
    for row in result:
        record = parse_strict_json_object(row["msg_value"].decode())
        assert row["status"] == ("malformed" if record is None else "ok"), row[
            "msg_value"
        ]
        for field in EVENT_SCHEMA:
            expected = expected_field((record or {}).get(field.name), field.dataType)
            assert row[field.name] == expected, row["msg_value"]


OVERSIZED_JSON_MEMBERS = [
    '"x": ' + "[" * 5_000 + "]" * 5_000,
    '"x": ' + '{"y":' * 5_000 + "null" + "}" * 5_000,
    '"x": ' + "9" * 5_000,
    '"x": 0.' + "9" * 5_000,
    '"' + "n" * 60_000 + '": 1',
    '"x": {"' + '\\"' * 40_000 + '" : "' + "v" * 60_000 + '"}',
]


def test_request_validation_allows_oversized_extra_fields(spark):
    expected = {'{"' + "n" * 60_000 + '\\q": 1, "a": 1, "b": 2}': "malformed"}
    for extra in OVERSIZED_JSON_MEMBERS:
        expected[f'{{{extra}, "a": 1, "b": 2}}'] = None
        expected[f'{{{extra}, "a": 1}}'] = "missing_field"
        expected[f'{{{extra}, "a": 1, "b": null}}'] = "bad_value"
        expected[f'{{{extra}, "a": 1, "b": 2,}}'] = "malformed"
    requests = make_df(spark, "place int, body string", enumerate(expected))
    errors = validate_records(requests, ["a", "b"]).select("place", "error")
    assert tuples(errors) == list(enumerate(expected.values()))


def test_message_decoding_allows_oversized_extra_fields(spark):
    device = "d" * 70_000
    values = [
        (f'{{{extra}, "device_type": "{device}"}}'.encode(),)
        for extra in OVERSIZED_JSON_MEMBERS
    ]
    decoded_df = decode_events(make_df(spark, "msg_value binary", values))
    assert tuples(decoded_df.select(F.col("device_type") == device)) == [(True,)] * len(
        values
    )


def test_non_utf8_values_are_malformed(spark):
    values = [
        None,
        b'{"device_type": "\xff"}',
        b'{"a": "\xed\xa0\x80"}',
        "{}".encode("utf-16"),
    ]
    decoded_df = decode_events(
        make_df(spark, "msg_value binary", [(value,) for value in values])
    )
    assert [row["status"] for row in collect_records(decoded_df)] == ["malformed"] * 4


def test_event_encode_decode_round_trip(spark, awkward, awkward_dir):
    def to_wire_value(value):
        if isinstance(value, float) and not math.isfinite(value):
            return None
        return value.replace(microsecond=0) if hasattr(value, "microsecond") else value

    messages = encode_events(load_table(spark, awkward_dir, "click_events")).select(
        "msg_value"
    )
    events = awkward["click_events"]
    expected = [
        {name: to_wire_value(event[name]) for name in EVENT_SCHEMA.names}
        for event in events
    ]
    assert_same_rows(decode_events(messages).select(EVENT_SCHEMA.names), expected)


def test_filter_does_not_duplicate_json_parsing(spark, awkward_dir):
    validated_df = validate_records(load_table(spark, awkward_dir, "scoring_requests"))
    assert (
        physical_plan(validated_df.filter(F.col("error").isNull())).count("from_json(")
        == 1
    )


def expected_line(line):
    fields, in_quotes = [""], False
    for char in line:
        in_quotes ^= char == '"'
        if char == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += char
    values = [
        re.sub(r'^"(.*)"$', r"\1", field.strip(" ")).strip(" ") for field in fields
    ]
    values += [""] * (3 - len(values))
    is_missing = [
        value in ("", "NA", "N/A", "NaN", "nan", "NULL", "null") for value in values
    ]
    numbers = [to_finite_float(value) for value in values]
    if in_quotes or len(values) > 3 or sum(is_missing) != numbers.count(None):
        return "bad", None, None, None
    return "incomplete" if any(is_missing) else "ok", *numbers


def make_corrupted_csv_lines():
    rng = random.Random(2)
    base_lines = [
        "1,2.5,-3e2",
        ' "1" ,NA,"2"',
        '"1,5",2,3',
        "1,null",
        '"","",""',
        "x" * 20_000,
    ]
    corrupted_lines = [
        corrupt_text(rng.choice(base_lines[:-1]), rng, '", e.\t') for _ in range(600)
    ]
    return [*base_lines, '2,3,"1', '5,"""3""",1', *corrupted_lines]
