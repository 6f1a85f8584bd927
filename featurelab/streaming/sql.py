"""Batch DuckDB SQL that reproduces the final results of the exact streaming queries.

DuckDB's JSON reader accepts NaN and trailing commas and keeps the first of any duplicate keys, so
the message queries are only equivalent for payloads without those defects.
"""

from featurelab.plans.clicks.sql import (
    CLEAN_CLICKS,
    CLICK_KEY,
    ENCODED,
    FEATURES_OF_FITTED,
    POSITIVE,
    UTC_MONTH,
    VALID_EVENTS,
)
from featurelab.plans.labelled.sql import FINITE_MEASURES, MEASURES
from featurelab.plans.runs.sql import USABLE_SCORES
from featurelab.plans.scoring.sql import VALIDATED, answers, latest_version_in_stage_sql


def _window_start_sql(timestamp_col: str, minutes: int) -> str:
    return f"time_bucket(INTERVAL {minutes} MINUTE, {timestamp_col}, 'UTC')"


def _json_field_sql(name: str, json_types: str, sql_type: str) -> str:
    return f"""CASE WHEN json_type(document, '{name}') IN ({json_types})
        THEN try_cast(document ->> '{name}' AS {sql_type}) END AS {name}"""


def _json_timestamp_sql(name: str) -> str:
    text = f"(document ->> '{name}')"
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN {parsed}::VARCHAR = {text} THEN {parsed} AT TIME ZONE 'UTC' END AS {name}"


_INTEGER = "'BIGINT', 'UBIGINT'"
_NUMBER = "'BIGINT', 'UBIGINT', 'DOUBLE'"

_DECODED = f"""
SELECT *, if(json_type(document) = 'OBJECT', 'ok', 'malformed') AS status,
    {_json_field_sql("event_id", _INTEGER, "BIGINT")},
    {_json_field_sql("user_id", _INTEGER, "BIGINT")},
    {_json_field_sql("product_id", _INTEGER, "BIGINT")},
    {_json_field_sql("product_category", "'VARCHAR'", "VARCHAR")},
    {_json_field_sql("device_type", "'VARCHAR'", "VARCHAR")},
    {_json_field_sql("click_duration", _NUMBER, "DOUBLE")},
    {_json_field_sql("page_views", _INTEGER, "INT")},
    {_json_field_sql("purchase_amt", _NUMBER, "DOUBLE")},
    {_json_timestamp_sql("business_ts")},
    {_json_timestamp_sql("producer_ts")}
FROM (SELECT *, try_cast(try(decode(msg_value)) AS JSON) AS document FROM click_messages)
"""

CONSUME_EVENT_STREAM = f"""
SELECT msg_partition, msg_offset, status, event_id, user_id, product_id, product_category,
    device_type, click_duration, page_views, purchase_amt, business_ts, producer_ts
FROM ({_DECODED})
"""

REFRESH_FEATURES_FROM_TOPIC = f"""
WITH accepted AS (
    SELECT *, {UTC_MONTH} AS click_month
    FROM (SELECT *, business_ts AS click_ts FROM ({CONSUME_EVENT_STREAM}))
    JOIN click_messages USING (msg_partition, msg_offset)
    WHERE {POSITIVE} AND page_views >= 0
        AND user_id IS NOT NULL AND product_id IS NOT NULL AND click_ts IS NOT NULL
), fitted AS (
    SELECT * FROM (FROM ({CLEAN_CLICKS}) UNION ALL BY NAME FROM accepted)
    QUALIFY row_number() OVER (
        PARTITION BY {CLICK_KEY}
        ORDER BY broker_ts DESC NULLS LAST, msg_partition DESC, msg_offset DESC
    ) = 1
)
{FEATURES_OF_FITTED}
"""

AUDIT_MESSAGE_TOPIC = f"""
SELECT msg_partition, count(*) AS n_messages,
    count(*) / (SELECT count(*) FROM click_messages) AS share, max(msg_offset) AS last_offset,
    count(*) FILTER (status = 'malformed') AS n_malformed,
    count(*) FILTER (msg_key IS NULL) AS n_keyless,
    count(*) FILTER (msg_key <> encode(user_id::VARCHAR)) AS n_wrong_key,
    count(msg_value) - count(DISTINCT msg_value) AS n_resent
FROM ({_DECODED})
GROUP BY msg_partition
"""

STREAM_DEDUPE_EVENTS = "SELECT DISTINCT * EXCLUDE (arrived_ts) FROM click_events"

_DISTINCT_VALID_EVENTS = f"SELECT DISTINCT * EXCLUDE (arrived_ts) FROM ({VALID_EVENTS})"
_ACTIVITY = """count(*) AS n_events, sum(page_views)::BIGINT AS total_views,
    avg(purchase_amt) AS avg_purchase"""

STREAM_USER_FEATURES = f"""
SELECT user_id, sum(page_views)::BIGINT AS user_total_views, avg(purchase_amt) AS user_avg_purchase,
    count(business_ts) AS user_click_count, max(producer_ts) AS last_producer_ts
FROM ({_DISTINCT_VALID_EVENTS})
GROUP BY user_id
"""

STREAM_CATEGORY_WINDOWS = f"""
SELECT {_window_start_sql("producer_ts", 10)} AS window_start, product_category, {_ACTIVITY}
FROM ({_DISTINCT_VALID_EVENTS})
GROUP BY window_start, product_category
"""

STREAM_SLIDING_DEVICE_ACTIVITY = f"""
SELECT {_window_start_sql("producer_ts", 15)} - to_minutes(earlier) AS window_start, device_type,
    product_category, count(*) AS n_rows, avg(click_duration) AS avg_duration
FROM ({VALID_EVENTS}), (VALUES (0), (15), (30), (45)) AS starts(earlier)
GROUP BY window_start, device_type, product_category
"""

STREAM_USER_SESSIONS = f"""
WITH paused AS (
    SELECT *, epoch_us(producer_ts) - lag(epoch_us(producer_ts)) OVER (
        PARTITION BY user_id ORDER BY producer_ts
    ) AS pause
    FROM ({_DISTINCT_VALID_EVENTS})
    WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY user_id ORDER BY producer_ts)
        AS visit
    FROM paused
)
SELECT user_id, min(producer_ts) AS session_start, max(producer_ts) AS session_end, {_ACTIVITY}
FROM numbered
GROUP BY user_id, visit
"""


def _history(kind: str) -> str:
    from_clause = (
        f"FROM fitted WHERE fitted.{kind}_id IS NOT DISTINCT FROM encoded.{kind}_id"
    )
    return f"""(SELECT count(click_ts) {from_clause}) AS {kind}_click_count,
        (SELECT avg(fitted.purchase_amt) {from_clause}) AS {kind}_avg_purchase"""


STREAM_ENRICH_EVENTS = f"""
WITH fitted AS ({CLEAN_CLICKS})
SELECT event_id, user_id, product_id, {_history("user")}, {_history("product")}, {ENCODED}
FROM ({VALID_EVENTS}) AS encoded
"""

STREAM_BURST_MINUTES = f"""
SELECT minute_start, n_messages, n_messages / 60 AS per_second,
    coalesce(sum(n_messages) OVER (
        ORDER BY epoch(minute_start) RANGE BETWEEN 3600 PRECEDING AND 60 PRECEDING
    ), 0)::BIGINT AS n_prior_hour,
    n_prior_hour > 0 AND 12 * n_messages >= n_prior_hour AS is_burst
FROM (
    SELECT {_window_start_sql("broker_ts", 1)} AS minute_start, count(*) AS n_messages
    FROM click_messages
    GROUP BY minute_start
)
"""

STREAM_LATE_EVENTS = f"""
SELECT {_window_start_sql("producer_ts", 60)} AS hour_start,
    count(*) FILTER (delay <= 600) AS n_on_time, count(*) FILTER (delay > 600) AS n_late,
    count(*) FILTER (delay < 0) AS n_early, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(arrived_ts) - epoch_us(producer_ts)) / 1e6 AS delay FROM click_events)
GROUP BY hour_start
"""

_ANSWERED_REQUESTS = f"""
FROM ({VALIDATED}) LEFT JOIN ({answers(latest_version_in_stage_sql("Production"))}) USING (request_id)
WHERE {latest_version_in_stage_sql("Production")} IS NOT NULL
"""

SCORE_REQUEST_STREAM = f"""
SELECT request_id, error IS NULL AS is_valid, prediction, confidence FROM ({_ANSWERED_REQUESTS})
"""

STREAM_SCORING_MONITOR = f"""
SELECT {_window_start_sql("received_ts", 60)} AS hour_start, prediction, count(*) AS n_requests,
    avg(confidence) AS avg_confidence
FROM ({_ANSWERED_REQUESTS})
GROUP BY hour_start, prediction
"""

STREAM_CONFUSION_COUNTS = f"""
SELECT run_id, target, prediction, count(*) AS n_rows,
    sum(if(target = prediction, count(*), 0)) OVER same_run / sum(count(*)) OVER same_run
        AS run_accuracy
FROM ({USABLE_SCORES})
WHERE split_name = 'test'
GROUP BY run_id, target, prediction
WINDOW same_run AS (PARTITION BY run_id)
"""

STREAM_SCALER_STATISTICS = f"""
SELECT column_name, count(*) AS n_rows, min(x) AS min_value, max(x) AS max_value,
    avg(x) AS mean_value, stddev_pop(x) AS sd_value
FROM (FROM flower_samples WHERE {FINITE_MEASURES} AND isfinite(target))
UNPIVOT (x FOR column_name IN ({MEASURES}))
GROUP BY column_name
"""
