"""DuckDB reference SQL for the exact click queries, not optimized for skew or scale."""

CLICK_KEY = "user_id, product_id, click_ts"
POSITIVE = """isfinite(purchase_amt) AND purchase_amt > 0
    AND isfinite(click_duration) AND click_duration > 0"""
FIT_CUTOFF = "TIMESTAMPTZ '2024-10-01 00:00:00+00'"
INTERACTIONS = """click_duration * page_views AS click_views_product,
    purchase_amt / (page_views::BIGINT + 1) AS purchase_views_ratio"""

VALID_EVENTS = f"SELECT * FROM click_events WHERE {POSITIVE} AND page_views >= 0"

CLEAN_CLICKS = f"""
SELECT * FROM (
    SELECT * FROM click_log
    WHERE {POSITIVE}
    QUALIFY row_number() OVER (
        PARTITION BY {CLICK_KEY}
        ORDER BY click_duration, page_views NULLS LAST, purchase_amt, device_type NULLS LAST,
            product_category NULLS LAST, click_hour NULLS LAST, click_weekday NULLS LAST,
            click_month NULLS LAST
    ) = 1
)
WHERE page_views >= 0
"""


def _category_index_sql(column: str) -> str:
    return f"""(
        SELECT code FROM (
            SELECT {column} AS value, (rank() OVER (ORDER BY {column} NULLS FIRST) - 1)::INT AS code
            FROM fitted GROUP BY {column}
        ) WHERE value IS NOT DISTINCT FROM encoded.{column}
    ) AS {column}_idx"""


def _min_max_scale_sql(column: str) -> str:
    min_sql, max_sql = (
        f"(SELECT {agg}({column})::DOUBLE FROM fitted)" for agg in ("min", "max")
    )
    return f"if({min_sql} = {max_sql}, 0, ({column} - {min_sql}) / ({max_sql} - {min_sql})) AS {column}_norm"


# Ordinal codes and min-max scaled measures for the `encoded` table, fit on the `fitted` table.
ENCODED = ",\n    ".join(
    [
        *map(_category_index_sql, ("device_type", "product_category")),
        *map(_min_max_scale_sql, ("click_duration", "page_views", "purchase_amt")),
    ]
)


def _values(table: str, *columns: str) -> str:
    """Build SQL that unpivots `columns` to text values, plus a numeric value for ID columns."""
    return " UNION ALL ".join(
        f"""SELECT '{column}' AS column_name, {column}::VARCHAR AS value_text,
            {column if column.endswith("_id") else "NULL::BIGINT"} AS number FROM {table}"""
        for column in columns
    )


def _unpivot_measures_sql(table: str) -> str:
    """Build SQL that unpivots `table` to one row per input row and measure."""
    return " UNION ALL ".join(
        f"SELECT '{column}' AS column_name, {column}::DOUBLE AS x FROM {table}"
        for column in ("click_duration", "page_views", "purchase_amt")
    )


_MEASURE_NAMES = (
    "(VALUES ('click_duration'), ('page_views'), ('purchase_amt')) AS m(column_name)"
)

CLEANING_REPORT = f"""
WITH counts AS (
    SELECT (SELECT count(*) FROM click_log) AS n_raw,
        (SELECT count(*) FROM click_log WHERE {POSITIVE}) AS n_positive,
        (SELECT count(*) FROM (SELECT DISTINCT {CLICK_KEY} FROM click_log WHERE {POSITIVE}))
            AS n_keys,
        (SELECT count(*) FROM ({CLEAN_CLICKS})) AS n_clean
)
SELECT n_raw AS raw_rows, n_raw - n_positive AS removed_not_positive,
    n_positive - n_keys AS removed_duplicate, n_keys - n_clean AS removed_bad_views,
    n_clean AS clean_rows, n_raw - n_clean AS removed_rows,
    round_even(10000 * (n_raw - n_clean) / nullif(n_raw, 0), 0) / 100 AS removed_pct
FROM counts
"""

DUPLICATE_KEY_AUDIT = f"""
SELECT {CLICK_KEY}, count(*) AS n_rows, count(DISTINCT click_log) AS n_variants,
    min(purchase_amt) AS min_purchase, max(purchase_amt) AS max_purchase,
    count(*) FILTER (page_views >= 0) BETWEEN 1 AND count(*) - 1 AS mixed_views
FROM click_log
WHERE {POSITIVE}
GROUP BY {CLICK_KEY}
HAVING count(*) > 1
"""

# Feature table built from the cleaned clicks in the `fitted` table.
FEATURES_OF_FITTED = f"""
SELECT DISTINCT user_id, product_id, {ENCODED},
    (sum(page_views) OVER by_user)::BIGINT AS user_total_views,
    avg(purchase_amt) OVER by_user AS user_avg_purchase,
    count(click_ts) OVER by_user AS user_click_count,
    (sum(page_views) OVER by_month)::BIGINT AS user_month_views,
    avg(purchase_amt) OVER by_month AS user_month_purchase,
    avg(purchase_amt) OVER by_product AS product_avg_purchase,
    count(click_ts) OVER by_product AS product_click_count,
    count(click_ts) OVER (PARTITION BY product_category) AS category_click_count,
    count(click_ts) OVER (PARTITION BY device_type, product_category) AS device_cat_click_count,
    {INTERACTIONS}
FROM fitted AS encoded
WINDOW by_user AS (PARTITION BY user_id), by_month AS (PARTITION BY user_id, click_month),
    by_product AS (PARTITION BY product_id)
"""

CLICK_FEATURES = f"WITH fitted AS ({CLEAN_CLICKS}) {FEATURES_OF_FITTED}"

USER_MONTH_FEATURES = f"""
SELECT DISTINCT ON (user_id, click_month) user_id, click_month,
    (sum(page_views) OVER by_month)::BIGINT AS user_month_views,
    avg(purchase_amt) OVER by_month AS user_month_purchase,
    (sum(page_views) OVER by_user)::BIGINT AS user_total_views,
    avg(purchase_amt) OVER by_user AS user_avg_purchase,
    count(click_ts) OVER by_user AS user_click_count
FROM ({CLEAN_CLICKS})
WINDOW by_user AS (PARTITION BY user_id), by_month AS (PARTITION BY user_id, click_month)
"""

PRODUCT_FEATURES = f"""
SELECT product_id, avg(purchase_amt) AS product_avg_purchase, count(click_ts) AS product_click_count
FROM ({CLEAN_CLICKS})
GROUP BY product_id
"""

CATEGORY_DEVICE_COUNTS = f"""
SELECT device_type, product_category, count(click_ts) AS device_cat_click_count,
    (sum(count(click_ts)) OVER (PARTITION BY product_category))::BIGINT AS category_click_count
FROM ({CLEAN_CLICKS})
GROUP BY device_type, product_category
"""

_EARLIER = (
    "ORDER BY epoch_us(click_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

POINT_IN_TIME_FEATURES = f"""
SELECT {CLICK_KEY},
    count(*) OVER by_user AS user_click_count,
    coalesce(sum(page_views) OVER by_user, 0)::BIGINT AS user_total_views,
    avg(purchase_amt) OVER by_user AS user_avg_purchase,
    count(*) OVER by_product AS product_click_count,
    avg(purchase_amt) OVER by_product AS product_avg_purchase,
    count(*) OVER (PARTITION BY product_category {_EARLIER}) AS category_click_count
FROM ({CLEAN_CLICKS})
WHERE click_ts IS NOT NULL
WINDOW by_user AS (PARTITION BY user_id {_EARLIER}),
    by_product AS (PARTITION BY product_id {_EARLIER})
"""

ORDINAL_CODES = f"""
WITH cleaned AS ({CLEAN_CLICKS})
SELECT column_name, value_text,
    row_number() OVER (
        PARTITION BY column_name ORDER BY number NULLS FIRST, value_text NULLS FIRST
    ) - 1 AS code,
    count(*) AS n_rows
FROM ({_values("cleaned", "device_type", "product_category", "user_id", "product_id")})
GROUP BY column_name, value_text, number
"""

_EXTENDED_COLUMNS = ("device_type", "product_category", "product_id")

EXTEND_ORDINAL_CODES = f"""
WITH cleaned AS ({CLEAN_CLICKS}),
seen AS (
    SELECT *, false AS in_events FROM ({_values("cleaned", *_EXTENDED_COLUMNS)})
    UNION ALL
    SELECT *, true FROM ({_values("click_events", *_EXTENDED_COLUMNS)})
)
SELECT column_name, value_text,
    row_number() OVER (
        PARTITION BY column_name
        ORDER BY bool_and(in_events), number NULLS FIRST, value_text NULLS FIRST
    ) - 1 AS code,
    bool_and(in_events) AS is_new
FROM seen
GROUP BY column_name, value_text, number
"""

TRANSFORM_LATER_CLICKS = f"""
WITH cleaned AS ({CLEAN_CLICKS}), fitted AS (FROM cleaned WHERE click_ts < {FIT_CUTOFF})
SELECT {CLICK_KEY}, {ENCODED}, {INTERACTIONS}
FROM cleaned AS encoded
WHERE click_ts >= {FIT_CUTOFF}
"""

EVENT_DRIFT_REPORT = f"""
WITH cleaned AS ({CLEAN_CLICKS}), valid_events AS ({VALID_EVENTS}),
fitted AS (
    SELECT column_name, min(x) AS fit_min, max(x) AS fit_max, avg(x) AS fit_mean,
        stddev_pop(x) AS fit_sd
    FROM {_MEASURE_NAMES} LEFT JOIN ({_unpivot_measures_sql("cleaned")}) USING (column_name)
    GROUP BY column_name
)
SELECT column_name, fit_min, fit_max, fit_mean, fit_sd, count(x) AS n_events, avg(x) AS event_mean,
    count(*) FILTER (x < fit_min) AS n_below, count(*) FILTER (x > fit_max) AS n_above,
    (avg(x) - fit_mean) / nullif(fit_sd, 0) AS mean_shift
FROM fitted LEFT JOIN ({_unpivot_measures_sql("valid_events")}) USING (column_name)
GROUP BY column_name, fit_min, fit_max, fit_mean, fit_sd
"""


def percent_bucket_sql(key: str) -> str:
    """Build SQL that hashes `key` into a bucket from 0 to 99 using seed 42."""
    return f"('0x' || substr(md5('42:' || {key}), 1, 8))::BIGINT % 100"


SPLIT_TRAIN_TEST = f"""
SELECT user_id, if({percent_bucket_sql("user_id")} < 20, 'test', 'train') AS split_name,
    count(*) AS n_rows
FROM click_log
GROUP BY user_id
"""

PREVIEW_CLICKS = """
SELECT *, count(*) OVER () AS total_rows
FROM click_log
ORDER BY click_ts, user_id, product_id, click_duration, page_views, purchase_amt, device_type,
    product_category, click_hour, click_weekday, click_month
LIMIT 5
"""

COLUMN_RANGES = f"""
WITH finite AS (FROM ({_unpivot_measures_sql("click_log")}) WHERE isfinite(x))
SELECT column_name, (SELECT count(*) FROM click_log) AS n_rows,
    (SELECT count(*) FROM click_log) - count(x) AS n_missing,
    count(*) FILTER (x < 0) AS n_negative, count(*) FILTER (x = 0) AS n_zero,
    min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS sd_value
FROM {_MEASURE_NAMES} LEFT JOIN finite USING (column_name)
GROUP BY column_name
"""

# Calendar columns derived from click_ts.
UTC_HOUR = "hour(click_ts AT TIME ZONE 'UTC')::INT"
UTC_WEEKDAY = "(dayofweek(click_ts AT TIME ZONE 'UTC') + 1)::INT"
UTC_MONTH = "month(click_ts AT TIME ZONE 'UTC')::INT"

CALENDAR_ACTIVITY = f"""
SELECT {UTC_MONTH} AS utc_month, {UTC_WEEKDAY} AS utc_weekday, {UTC_HOUR} AS utc_hour,
    count(*) AS n_rows,
    count(*) FILTER (
        click_month IS DISTINCT FROM {UTC_MONTH}
        OR click_weekday IS DISTINCT FROM {UTC_WEEKDAY}
        OR click_hour IS DISTINCT FROM {UTC_HOUR}
    ) AS n_mismatched
FROM click_log
GROUP BY utc_month, utc_weekday, utc_hour
"""

KEY_SKEW = f"""
SELECT column_name AS key_name, value_text AS key_value, count(*) AS n_rows,
    count(*) / (SELECT count(*) FROM click_log) AS share,
    2 * count(*) > (SELECT count(*) FROM click_log) AS is_skewed
FROM ({_values("click_log", "user_id", "product_id", "device_type", "product_category")})
GROUP BY column_name, value_text
"""

HOT_KEY_AGGREGATE = """
SELECT product_category, count(*) AS n_rows, count(click_ts) AS click_count,
    count(DISTINCT user_id) AS n_users, count(DISTINCT product_id) AS n_products,
    coalesce(sum(page_views) FILTER (page_views >= 0), 0)::BIGINT AS total_views,
    avg(purchase_amt) FILTER (isfinite(purchase_amt) AND purchase_amt > 0) AS avg_purchase,
    max(purchase_amt) FILTER (isfinite(purchase_amt) AND purchase_amt > 0) AS max_purchase
FROM click_log
GROUP BY product_category
"""

MERGE_EVENTS_INTO_CLICKS = f"""
WITH winners AS (
    SELECT {CLICK_KEY}, click_duration, page_views, purchase_amt, device_type, product_category,
        {UTC_HOUR}, {UTC_WEEKDAY}, {UTC_MONTH}
    FROM (SELECT *, business_ts AS click_ts FROM ({VALID_EVENTS}))
    QUALIFY row_number() OVER (
        PARTITION BY {CLICK_KEY}
        ORDER BY producer_ts DESC, click_duration, page_views, purchase_amt,
            device_type NULLS LAST, product_category NULLS LAST
    ) = 1
),
candidates AS (
    SELECT *, false AS is_event FROM ({CLEAN_CLICKS}) UNION ALL SELECT *, true FROM winners
)
SELECT * EXCLUDE (is_event),
    CASE WHEN NOT is_event THEN 'kept' WHEN count(*) OVER same_key = 2 THEN 'updated'
        ELSE 'inserted' END AS merge_action
FROM candidates
WINDOW same_key AS (PARTITION BY {CLICK_KEY})
QUALIFY is_event OR count(*) OVER same_key = 1
"""

INCREMENTAL_USER_FEATURES = f"""
SELECT user_id, sum(page_views)::BIGINT AS user_total_views,
    avg(purchase_amt) AS user_avg_purchase, count(click_ts) AS user_click_count,
    count(DISTINCT CASE WHEN click_ts < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 1
        WHEN click_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 2 ELSE 3 END)::INT AS n_deliveries
FROM ({CLEAN_CLICKS})
GROUP BY user_id
"""
