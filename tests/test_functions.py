"""Tests for column expressions against hand-computed values and plain Python results."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from featurelab.functions import draws, numeric, scores, times
from featurelab.models.linear import LinearModel
from tests.support import make_df, collect_records, utc


def apply(spark, data_type, column_fn, values):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [
        row["y"] for row in collect_records(df.select(column_fn(F.col("x")).alias("y")))
    ]


def test_is_finite_and_is_positive_reject_nan_and_infinity(spark):
    values = [1.0, 0.0, -1.0, math.nan, math.inf, -math.inf, None]
    assert apply(spark, "double", numeric.is_finite, values) == [
        *[True] * 3,
        *[False] * 3,
        None,
    ]
    assert apply(spark, "double", numeric.is_positive, values) == [
        True,
        *[False] * 5,
        None,
    ]


def test_parse_decimal_accepts_only_finite_decimal_literals(spark):
    accepted = {"5": 5.0, "-5.": -5.0, "+.5": 0.5, "6.3E-1": 0.63, "007": 7.0}
    rejected = [
        "",
        ".",
        " 5",
        "5\n",
        "1e999",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1_0",
        "٥",
        None,
    ]
    parsed = apply(spark, "string", numeric.parse_decimal, [*accepted, *rejected])
    assert parsed == [*accepted.values(), *[None] * len(rejected)]


def test_round_half_even_tolerates_floating_point_error(spark):
    values = [
        0.90625,
        0.90635,
        math.nextafter(0.84375, 0),
        math.nextafter(0.90625, 1),
        0.906251,
    ]
    result = apply(spark, "double", lambda x: numeric.round_half_even(x, 4), values)
    assert result == [0.9062, 0.9064, 0.8438, 0.9062, 0.9063]


def test_arithmetic_features_do_not_overflow(spark):
    views = [0, 2**31 - 1, -1]
    ratios = apply(spark, "int", lambda x: numeric.smoothed_ratio(F.lit(2.0), x), views)
    assert ratios == [2.0, 2.0**-30, None]
    squares = apply(spark, "int", lambda x: numeric.interaction(x, x), views)
    assert squares == [0.0, float((2**31 - 1) ** 2), 1.0]


def test_calendar_features_use_utc_and_sunday_week_start(spark):
    def build_calendar_array(ts):
        return F.array(*times.calendar_features(ts).values())

    timestamps = [
        utc("2024-01-07"),
        utc("2024-02-29 23:59:59.9"),
        utc("1969-12-31 23:59:59.5"),
        None,
    ]
    expected = [[0, 1, 1], [23, 5, 2], [23, 4, 12], [None] * 3]
    assert apply(spark, "timestamp", build_calendar_array, timestamps) == expected


def test_format_event_time_uses_utc_and_drops_fractional_seconds(spark):
    # The first timestamp falls in a DST gap in the session time zone.
    timestamps = [utc("2024-03-10 02:30:00.9"), utc("1969-12-31 23:59:59.5"), None]
    formatted = apply(spark, "timestamp", times.format_event_time, timestamps)
    assert formatted == ["2024-03-10 02:30:00", "1969-12-31 23:59:59", None]
    shifted = apply(
        spark, "timestamp", lambda x: times.format_event_time(x, 364), timestamps[:1]
    )
    assert shifted == ["2025-03-09 02:30:00"]


def test_parse_event_time_accepts_only_valid_times_in_exact_format(spark):
    valid = ["2024-03-10 02:30:00", "2024-02-29 23:59:59", "1582-10-10 00:00:00"]
    invalid = ["2025-02-29 00:00:00", "2025-01-01 24:00:00", "2025-01-01 23:59:60"]
    invalid += [
        "0000-01-01 00:00:00",
        "2025-01-01T00:00:00",
        "2025-1-1 00:00:00",
        "2025-01-01",
    ]
    invalid += ["2025-01-01 00:00:00\n", "2025-01-01 00:00:00.5"]
    parsed = apply(spark, "string", times.parse_event_time, valid + invalid)
    assert parsed == [*map(utc, valid), *[None] * len(invalid)]


def test_periods_are_start_inclusive_and_end_exclusive(spark):
    timestamps = [
        utc("2025-02-01 10:10"),
        utc("2025-02-01 10:19:59.9"),
        utc("1969-12-31 23:59:59.9"),
    ]
    starts = apply(spark, "timestamp", lambda x: times.period_start(x, 600), timestamps)
    assert starts == [
        utc("2025-02-01 10:10"),
        utc("2025-02-01 10:10"),
        utc("1969-12-31 23:50"),
    ]


def test_draws_cover_range_with_exclusive_upper_bound(spark):
    uniform_values = [0.0, 0.5, 1 - 2.0**-53]
    assert apply(
        spark, "double", lambda u: draws.uniform_int(u, 1, 11), uniform_values
    ) == [1, 6, 10]
    assert apply(
        spark, "double", lambda u: draws.pick_category(u, "abc"), uniform_values
    ) == ["a", "b", "c"]
    assert apply(
        spark, "double", lambda u: draws.log_uniform(u, 2, 1), uniform_values
    ) == [2.0, 3.72, 8.39]
    timestamps = apply(spark, "double", times.epoch_to_timestamp, [1.5])
    assert timestamps == [utc("1970-01-01 00:00:01.5")]


def test_percent_bucket_matches_python_md5_reference(spark):
    keys = [0, -3, 2**40, *range(100, 130)]
    expected = [
        int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 100 for key in keys
    ]
    assert apply(spark, "bigint", draws.percent_bucket, [*keys, None]) == [
        *expected,
        None,
    ]


def test_argmax_class_breaks_ties_by_lowest_class(spark):
    def predict_class(x):
        return scores.argmax_class([x[0], x[1], x[2]], [0, 1, 5])

    values = [[0.2, 0.4, 0.4], [0.1, 0.1, 0.1], [None, 0.0, 0.3], [None] * 3]
    assert apply(spark, "array<double>", predict_class, values) == [1, 0, 5, None]


@pytest.mark.parametrize("joint", [False, True])
def test_probabilities_are_numerically_stable_for_extreme_margins(spark, joint):
    model = LinearModel(["a", "b"], {0: [0, 1, 0], 1: [0, 0, 1]}, joint)
    margins = [[-5000.0, -5000.0 - math.log(3)], [1e300, -1e300], [-1e300, -2e300]]
    scored_df = model.transform(make_df(spark, "a double, b double", margins))
    first, *others = [row.class_scores for row in scored_df.collect()]
    assert first == pytest.approx([0.75, 0.25])
    assert others == [[1.0, 0.0], [1.0, 0.0]]
