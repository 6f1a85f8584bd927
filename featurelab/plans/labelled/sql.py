"""DuckDB reference SQL for the exact queries on labelled rows."""

from featurelab.plans.clicks.sql import percent_bucket_sql
from featurelab.schemas import FLOWER_MEASURES

MEASURES = ", ".join(FLOWER_MEASURES)
FINITE_MEASURES = " AND ".join(f"isfinite({name})" for name in FLOWER_MEASURES)

DISTINCT_SAMPLES = f"""
SELECT min(sample_id) AS sample_id, {MEASURES}, target::INT AS target
FROM flower_samples
WHERE {FINITE_MEASURES} AND target IN (0, 1, 2)
GROUP BY ALL
"""


def parse_decimal_sql(text: str) -> str:
    """Build SQL that parses `text` as a finite number, yielding null for invalid input."""
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def _standardize_sql(fit_predicate: str = "true") -> str:
    window = f"FILTER ({fit_predicate}) OVER ()"
    return ", ".join(
        f"""CASE WHEN min({column}) {window} = max({column}) {window} THEN 0
            ELSE ({column} - avg({column}) {window}) / stddev_pop({column}) {window} END AS {column}"""
        for column in FLOWER_MEASURES
    )


_CSV_FIELDS = rf"""
WITH split AS (
    SELECT file_id, line_no,
        (length(line_text) - length(replace(line_text, '"', ''))) % 2 = 1 AS unclosed,
        regexp_extract_all(line_text || ',', '((?:[^,"]|"[^"]*")*),', 1) AS fields
    FROM flower_csv_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
),
cells AS (
    SELECT *, trim(regexp_replace(trim(fields[place], ' '), '^"(.*)"$', '\1'), ' ') AS cell
    FROM split, (
        VALUES (1, 'sepal_length'), (2, 'sepal_width'), (3, 'petal_length'), (4, 'petal_width'),
            (5, 'target')
    ) AS header(place, column_name)
)
SELECT *, {parse_decimal_sql("cell")} AS number,
    coalesce(cell, '') IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') AS is_missing
FROM cells
"""

_LINE_VALUES = ", ".join(
    f"if(status = 'bad', NULL, max(number) FILTER (column_name = '{name}')) AS {name}"
    for name in (*FLOWER_MEASURES, "target")
)

READ_LABELLED_CSV = f"""
SELECT file_id, line_no,
    CASE WHEN bool_or(unclosed OR len(fields) > 5 OR (number IS NULL AND NOT is_missing)) THEN 'bad'
        WHEN bool_or(is_missing) THEN 'incomplete' ELSE 'ok' END AS status,
    {_LINE_VALUES}
FROM ({_CSV_FIELDS})
GROUP BY file_id, line_no
"""

INFER_CSV_TYPES = rf"""
SELECT file_id, column_name,
    CASE WHEN bool_or(number IS NULL AND NOT is_missing) THEN 'string'
        WHEN bool_and(NOT is_missing AND regexp_full_match(cell, '[+-]?\d{{1,18}}')) THEN 'bigint'
        ELSE 'double' END AS inferred_type,
    count(*) FILTER (is_missing) AS n_missing,
    count(*) FILTER (number IS NULL AND NOT is_missing) AS n_text
FROM ({_CSV_FIELDS})
WHERE NOT unclosed
GROUP BY file_id, column_name
"""

PREPARE_LABELLED_SNAPSHOT = f"""
SELECT file_id, line_no, {_standardize_sql()}, target
FROM (
    FROM ({READ_LABELLED_CSV})
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY {MEASURES}, target ORDER BY file_id, line_no) = 1
)
"""


def _snapshot_sql(version: str, is_latest: bool, rows: str) -> str:
    return f"""
    SELECT '{version}' AS data_version, sample_id, {is_latest} AS is_latest, {_standardize_sql()},
        target
    FROM (
        SELECT min(sample_id) AS sample_id, {MEASURES}, target
        FROM flower_samples
        WHERE {rows} AND {FINITE_MEASURES} AND isfinite(target)
        GROUP BY ALL
    )"""


VERSIONED_SNAPSHOTS = f"""
{_snapshot_sql("20240701_000000", False, "added_ts < TIMESTAMPTZ '2024-07-01 00:00:00+00'")}
UNION ALL
{_snapshot_sql("20250101_000000", True, "true")}
"""

STANDARDIZE_ON_TRAIN = f"""
SELECT sample_id, split_name, {_standardize_sql("split_name = 'train'")}, target
FROM (
    SELECT *, if({percent_bucket_sql("sample_id")} < 20, 'test', 'train') AS split_name
    FROM ({DISTINCT_SAMPLES})
)
"""
