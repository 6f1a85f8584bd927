"""Small synthetic tables that cover the edge cases a job must handle.

All data is generated for the tests, including the deliberately corrupted messages and CSV lines.
"""

import json
import math
import random
from datetime import timedelta

from featurelab.schemas import EVENT_SCHEMA, FLOWER_MEASURES
from tests.support import utc

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
# The last two sort one way by code point and the other way in UTF-16.
EDGE_CASE_STRINGS = [
    None,
    "",
    " pc",
    "Mobile",
    "\u00e9",
    "e\u0301",
    "x" * 1200,
    "\uff5e",
    "\U0001f600",
]
HOT_USER = 5_000_000_007
HOT_TIMESTAMP = utc("2024-03-10 06:00:00")
FEED_START = utc("2025-02-01 22:00:00")


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    clicks = _make_clicks(rng)
    runs = _make_training_runs(rng)
    return {
        "click_log": clicks,
        "click_events": _make_events(rng, clicks),
        "click_messages": _make_messages(rng, _make_events(rng, clicks)),
        "flower_samples": _make_samples(rng),
        "flower_csv_lines": _make_csv_lines(rng),
        "scoring_requests": _make_requests(rng),
        "training_runs": runs,
        "run_metrics": _make_run_metrics(rng, runs),
        "run_scores": _make_run_scores(rng),
        "model_versions": _make_model_versions(),
        "model_weights": _make_model_weights(rng),
    }


def _maybe_edge_case(rng, default, edge_cases, probability=0.06):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _make_click_values(rng):
    return {
        "user_id": (
            HOT_USER
            if rng.random() < 0.5
            else _maybe_edge_case(rng, rng.randrange(-3, 120), [None])
        ),
        "product_id": (
            9
            if rng.random() < 0.4
            else _maybe_edge_case(rng, rng.randrange(6_000), [None, -1])
        ),
        "product_category": _maybe_edge_case(
            rng, rng.choice(["electronics"] * 3 + ["food"]), EDGE_CASE_STRINGS
        ),
        "device_type": _maybe_edge_case(
            rng, rng.choice(["mobile", "pc"]), EDGE_CASE_STRINGS
        ),
        "click_duration": _maybe_edge_case(
            rng, rng.randrange(1, 9) / 2, [*NON_FINITE_VALUES, 0.0, -0.0, -1, 1e9]
        ),
        "page_views": _maybe_edge_case(rng, rng.randrange(4), [None, -1, 2**31 - 1]),
        "purchase_amt": _maybe_edge_case(
            rng, rng.randrange(1, 40) / 4, [*NON_FINITE_VALUES, 0.0, -2.0, 1e7]
        ),
    }


def _make_clicks(rng):
    boundaries = [utc("2024-07-01"), utc("2024-10-01"), utc("2025-01-01")]
    edge_case_timestamps = [None, utc("1969-12-31 23:59:59.5"), *boundaries]
    clicks = []
    for _ in range(9_000):
        random_ts = utc("2024-01-01") + timedelta(seconds=rng.uniform(0, 396 * 86_400))
        click_ts = _maybe_edge_case(
            rng,
            HOT_TIMESTAMP if rng.random() < 0.4 else random_ts,
            edge_case_timestamps,
        )
        calendar_fields = {
            "click_hour": click_ts and click_ts.hour,
            "click_weekday": click_ts and click_ts.isoweekday() % 7 + 1,
            "click_month": _maybe_edge_case(
                rng, click_ts and click_ts.month, [None, 13]
            ),
        }
        clicks.append(
            {**_make_click_values(rng), "click_ts": click_ts, **calendar_fields}
        )
    for click in rng.sample(clicks, 900):
        changed_cols = rng.sample(
            ["page_views", "purchase_amt", "device_type"], rng.randrange(3)
        )
        clicks.append(
            {**click, **{name: _make_click_values(rng)[name] for name in changed_cols}}
        )
    clicks += [
        {**clicks[0], "click_duration": 1.0, "purchase_amt": 1.0, "page_views": 1}
    ] * 3_000
    rng.shuffle(clicks)
    return clicks


def _make_events(rng, clicks):
    events = []
    for _ in range(900):
        producer_ts = FEED_START + timedelta(
            minutes=10 * rng.randrange(40), seconds=rng.choice([0, 0, 1])
        )
        business_ts = _maybe_edge_case(
            rng,
            producer_ts - timedelta(seconds=rng.random()),
            [None, utc("2024-03-10")],
        )
        event = {
            **_make_click_values(rng),
            "business_ts": business_ts,
            "producer_ts": producer_ts,
        }
        if rng.random() < 0.3:
            click = rng.choice(clicks[:150])
            event.update(
                user_id=click["user_id"],
                product_id=click["product_id"],
                business_ts=click["click_ts"],
            )
        events.append({**event, "event_id": rng.randrange(400)})
    events += rng.choices(events, k=150)
    events += [
        {**events[0], "click_duration": 1.0, "purchase_amt": 1.0, "page_views": 1}
    ] * 500
    rng.shuffle(events)
    edge_case_delays = [-1.5, 0, 600, 600.000001, 80_000]
    delays = [
        timedelta(seconds=_maybe_edge_case(rng, rng.random(), edge_case_delays))
        for _ in events
    ]
    return [
        {**e, "arrived_ts": e["producer_ts"] + delay}
        for e, delay in zip(events, delays)
    ]


def _make_messages(rng, events):
    malformed_payloads = [
        None,
        b"",
        b"\xff\xfe{}",
        b'{"user_id": 1',
        b"[1]",
        b"null",
        b"{'a': 1}",
        b"{} {}",
    ]
    invalid_values = [
        None,
        "7",
        2.5,
        True,
        [1],
        2**40,
        2**70,
        "2025-02-30 00:00:00",
        "2025-2-1 0:00:00",
    ]
    messages = []
    for offset, event in enumerate(events):
        fields = {name: event[name] for name in EVENT_SCHEMA.names}
        for name, value in fields.items():
            if name.endswith("_ts") and value:
                fields[name] = f"{value:%Y-%m-%d %H:%M:%S}"
            elif isinstance(value, float) and not math.isfinite(value):
                fields[name] = None
        if rng.random() < 0.15:
            fields[rng.choice([*EVENT_SCHEMA.names, "USER_ID"])] = rng.choice(
                invalid_values
            )
        value = json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()
        messages.append(
            {
                "msg_offset": offset // 3,
                "msg_partition": offset % 3,
                "msg_key": _maybe_edge_case(
                    rng, str(event["user_id"]).encode(), [None, b"007", b"\xff"]
                ),
                "msg_value": _maybe_edge_case(rng, value, malformed_payloads),
                "broker_ts": event["arrived_ts"],
            }
        )
    return messages


def make_flower_measures(rng, target):
    """Generate synthetic flower measurements for one of three slightly overlapping classes."""
    class_means = [(5.0, 3.4, 1.5, 0.3), (5.9, 2.5, 4.2, 1.3), (6.9, 3.2, 5.8, 2.2)][
        target
    ]
    return {
        name: round(rng.gauss(mean, 0.3), 1)
        for name, mean in zip(FLOWER_MEASURES, class_means)
    }


def _make_samples(rng):
    rows = []
    for _ in range(1_500):
        target = rng.choice([0, 0, 1, 1, 2])
        features = {
            k: _maybe_edge_case(rng, v, NON_FINITE_VALUES, 0.01)
            for k, v in make_flower_measures(rng, target).items()
        }
        label = _maybe_edge_case(
            rng, float(target), [*NON_FINITE_VALUES, 1.5, 3.0, 0.0]
        )
        rows.append({**features, "target": label})
    rows += rng.choices(rows, k=200)
    rng.shuffle(rows)
    added_timestamps = [
        utc("2024-02-01"),
        utc("2024-06-30 23:59:59"),
        utc("2024-07-01"),
        utc("2025-03-01"),
    ]
    return [
        {"sample_id": 3 * i - 30, **row, "added_ts": rng.choice(added_timestamps)}
        for i, row in enumerate(rows)
    ]


def _make_csv_lines(rng):
    edge_case_fields = [
        "",
        "NA",
        "N/A",
        "nan",
        "NULL",
        '""',
        ' "5" ',
        "5e0",
        "+.5",
        "5.",
        "-0",
    ]
    edge_case_fields += ['"5,1"', "5cm", "1e999", "Infinity", "1d", "\t5", "٥"]
    edge_case_lines = ["", "   ", "1,2,3", "1,2,3,4,5,", '1,2,"3,4,5', ",,,,"]
    edge_case_lines += ["5,3,1,0,0", "5.0,3,1,0,0.0"]
    header = ",".join([*FLOWER_MEASURES, "target"])
    integer_lines = ["1,2,3.5,4,0", f"-1,,3,+4,{'9' * 19}"]
    files = {1: [], 2: [], 3: integer_lines, 4: ["  ", '"1'], 5: []}
    for _ in range(600):
        target = rng.randrange(3)
        fields = [*map(str, make_flower_measures(rng, target).values()), str(target)]
        line = ",".join(
            _maybe_edge_case(rng, field, edge_case_fields) for field in fields
        )
        files[rng.choice([1, 2])].append(
            _maybe_edge_case(rng, line, edge_case_lines, 0.1)
        )
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in files.items()
        for line_no, text in enumerate([header, *lines], start=1)
    ]


def _make_requests(rng):
    edge_case_values = [None, "6.3", "1e0", " 5", "NaN", "1e999", "wide", True, [5], -9]
    edge_case_bodies = [
        None,
        "",
        " \n",
        "{}",
        "{ }",
        "[1, 2]",
        "null",
        '{"data": [1,2,3]}',
        '{"a": 1',
    ]
    requests = []
    for i in range(400):
        features = make_flower_measures(rng, rng.randrange(3))
        body = json.dumps(
            {
                name: _maybe_edge_case(rng, x, edge_case_values)
                for name, x in features.items()
            }
        )
        requests.append(
            {
                "request_id": 2**33 + i,
                "received_ts": utc("2025-01-27")
                + timedelta(hours=6 * rng.randrange(24)),
                "body": _maybe_edge_case(rng, body, edge_case_bodies, 0.15),
            }
        )
    requests += rng.choices(requests, k=40) + [requests[0]] * 200
    rng.shuffle(requests)
    return requests


def _make_training_runs(rng):
    return [
        {
            "run_id": run_id,
            "started_ts": utc("2024-05-01"),
            "reg_c": rng.choice([None, 0.1, 1.0, math.nan]),
            "solver": rng.choice([None, "newton", "Newton"]),
            "max_iter": 100,
            "data_version": _maybe_edge_case(
                rng, f"2024010{rng.randrange(1, 5)}_000000", [None, ""]
            ),
            "run_status": _maybe_edge_case(rng, "completed", [None, "Completed"]),
        }
        for run_id in range(-5, 150)
    ]


def _make_run_metrics(rng, runs):
    metric_names = ["accuracy", "f1_macro", "auc_ovr"]
    return [
        {
            "run_id": _maybe_edge_case(rng, rng.choice(runs)["run_id"], [999]),
            "metric_name": _maybe_edge_case(
                rng, rng.choice(metric_names), ["Accuracy", "accuracy ", "train_loss"]
            ),
            "metric_value": _maybe_edge_case(
                rng, rng.choice([0.85, 0.9, 0.95, 0.95, 1.0]), NON_FINITE_VALUES[1:]
            ),
            "logged_ts": utc("2024-05-01") + timedelta(seconds=rng.randrange(2)),
        }
        for _ in range(1_200)
    ]


def _make_run_scores(rng):
    edge_case_scores = [
        None,
        [],
        [0.5, 0.5],
        [0.1] * 4,
        [0.2, None, 0.1],
        [math.nan, 0.0, 0.0],
    ]
    edge_case_scores += [[-0.5, 2.0, 0.0], [0.0, -0.0, 0.0]]
    rows = []
    for row_no in range(6_000):
        run_id = 1 if rng.random() < 0.7 else rng.randrange(2, 40)
        target = rng.randrange(2 if run_id == 2 else 3)
        decimals = rng.choice([1, 9])
        scores = [
            round((rng.random() + (k == target) * 0.8) / 1.8, decimals)
            for k in range(3)
        ]
        split = _maybe_edge_case(rng, rng.choice(["test", "test", "train"]), ["Test"])
        rows.append(
            {
                "run_id": run_id,
                "row_no": row_no,
                "split_name": {3: "train", 4: "test", 5: "validation"}.get(
                    run_id, split
                ),
                "target": (
                    None
                    if run_id == 6
                    else _maybe_edge_case(rng, target, [None, -1, 3])
                ),
                "class_scores": (
                    [0.3] * 3
                    if run_id == 7
                    else _maybe_edge_case(rng, scores, edge_case_scores)
                ),
            }
        )
    rows += rng.choices(rows, k=500)
    rng.shuffle(rows)
    return rows


def _make_model_versions():
    versions = [
        (1, "Archived", utc("2025-01-28")),
        (2, "Production", utc("2025-01-30")),
        (3, "Production", utc("2025-01-30")),
        (4, "Staging", None),
        (5, "production", None),
        (2**40, "Production", utc("2025-01-31")),
    ]
    return [
        {
            "model_version": v,
            "stage": stage,
            "registered_ts": utc("2025-01-01"),
            "promoted_ts": ts,
        }
        for v, stage, ts in versions
    ]


def _make_model_weights(rng):
    """Generate weights: none for the last version, a class missing in v1, all ties in v5."""
    weight_cols = ["intercept", *[f"w_{name}" for name in FLOWER_MEASURES]]
    return [
        {
            "model_version": version,
            "class_id": label,
            **{
                name: 0.0 if version == 5 else rng.gauss(0, 0.5) for name in weight_cols
            },
        }
        for version in (1, 2, 3, 4, 5, 77)
        for label in ((0, 2) if version == 1 else (0, 1, 2))
    ]
