"""DuckDB SQL equivalents of the exact scoring queries.

DuckDB's JSON reader accepts NaN and trailing commas and keeps the first value of a duplicate key,
so these queries are equivalent only for request bodies that contain none of those.
"""

from featurelab.plans.labelled.sql import (
    DISTINCT_SAMPLES,
    FINITE_MEASURES,
    parse_decimal_sql,
)
from featurelab.plans.runs.sql import holdout_metrics_sql
from featurelab.schemas import FLOWER_MEASURES

_NUMBERS = ", ".join(
    parse_decimal_sql(f"(document ->> '{name}')") for name in FLOWER_MEASURES
)
_VALUES = ", ".join(
    f"if(error IS NULL, numbers[{index}], NULL) AS {name}"
    for index, name in enumerate(FLOWER_MEASURES, start=1)
)

VALIDATED = rf"""
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM scoring_requests
),
checked AS (
    SELECT *, [{_NUMBERS}] AS numbers,
        CASE WHEN body IS NULL OR regexp_full_match(body, '\s*(\{{\s*\}}\s*)?') THEN 'empty'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN NOT list_has_all(json_keys(document), {list(FLOWER_MEASURES)}) THEN 'missing_field'
            WHEN list_count(numbers) < 4 THEN 'bad_value' END AS error
    FROM parsed
)
SELECT request_id, received_ts, error, {_VALUES} FROM checked
"""

VALIDATE_REQUESTS = f"SELECT * EXCLUDE (received_ts) FROM ({VALIDATED})"


def latest_version_in_stage_sql(stage: str) -> str:
    """Build SQL for the latest version in `stage` that has weights, or NULL if there is none."""
    return f"""(
        SELECT max(model_version) FROM model_versions SEMI JOIN model_weights USING (model_version)
        WHERE stage = '{stage}'
    )"""


def class_probabilities_sql(rows: str, id_col: str) -> str:
    """Build SQL that scores each input row with its `model_version`, giving one row per class."""
    weighted_sum = " + ".join(f"w_{name} * {name}" for name in FLOWER_MEASURES)
    return f"""
    SELECT *, sigmoid / sum(sigmoid ORDER BY class_id) OVER same_row AS probability,
        (first(class_id ORDER BY margin DESC, class_id) OVER same_row)::INT AS prediction
    FROM (
        SELECT *, intercept + {weighted_sum} AS margin, 1 / (1 + exp(-margin)) AS sigmoid
        FROM ({rows}) JOIN model_weights USING (model_version)
    )
    WINDOW same_row AS (PARTITION BY {id_col}, model_version)
    """


def answers(version_sql: str) -> str:
    """Build SQL for each valid request's prediction and confidence from the given model version."""
    requests_sql = f"SELECT *, {version_sql} AS model_version FROM ({VALIDATED}) WHERE error IS NULL"
    return f"""
    SELECT request_id, model_version, prediction, probability AS confidence
    FROM ({class_probabilities_sql(requests_sql, "request_id")})
    WHERE class_id = prediction
    """


_VERSION_AT_ARRIVAL = """(
    SELECT model_version FROM model_versions SEMI JOIN model_weights USING (model_version)
    WHERE promoted_ts <= received_ts
    ORDER BY promoted_ts DESC, model_version DESC
    LIMIT 1
)"""

SCORE_REQUESTS_AS_SERVED = f"""
SELECT request_id, model_version, prediction, confidence
FROM ({VALIDATED}) LEFT JOIN ({answers(_VERSION_AT_ARRIVAL)}) USING (request_id)
WHERE error IS NULL
"""

COMPARE_STAGING_WITH_PRODUCTION = f"""
SELECT production.prediction AS production_class, staging.prediction AS staging_class,
    count(*) AS n_requests, avg(production.confidence) AS production_confidence,
    avg(staging.confidence) AS staging_confidence
FROM ({answers(latest_version_in_stage_sql("Production"))}) AS production
JOIN ({answers(latest_version_in_stage_sql("Staging"))}) AS staging USING (request_id)
GROUP BY production_class, staging_class
"""

_MEASURED_SAMPLES = f"""
SELECT *, {latest_version_in_stage_sql("Production")} AS model_version
FROM flower_samples WHERE {FINITE_MEASURES}
"""

PREDICT_CLASS_PROBABILITIES = f"""
SELECT sample_id, class_id, model_version, probability, class_id = prediction AS is_predicted
FROM ({class_probabilities_sql(_MEASURED_SAMPLES, "sample_id")})
"""

_SAMPLES_BY_VERSION = f"""
FROM ({DISTINCT_SAMPLES}), (SELECT DISTINCT model_version FROM model_weights)
"""

_BACKTEST_SCORES = f"""
SELECT model_version AS run_id, known AS class_id, target, prediction,
    max(probability) FILTER (scored.class_id = known) AS score
FROM ({class_probabilities_sql(_SAMPLES_BY_VERSION, "sample_id")}) AS scored,
    (VALUES (0), (1), (2)) AS classes(known)
GROUP BY model_version, sample_id, known, target, prediction
"""

BACKTEST_MODEL_VERSIONS = f"""
SELECT model_version, coalesce(n_rows, 0) AS n_rows, accuracy, f1_macro, auc_ovr
FROM (SELECT DISTINCT model_version FROM model_weights)
LEFT JOIN ({holdout_metrics_sql(_BACKTEST_SCORES)}) ON run_id = model_version
"""

_ROUNDED_METRICS = ", ".join(
    f"round_even(round(10000 * coalesce({name}, 0), 9), 0) / 10000 AS {name}"
    for name in ("accuracy", "f1_macro", "auc_ovr")
)

PROMOTE_STAGING_MODEL = f"""
WITH rounded AS (SELECT model_version, {_ROUNDED_METRICS} FROM ({BACKTEST_MODEL_VERSIONS})),
candidate AS (FROM rounded WHERE model_version = {latest_version_in_stage_sql("Staging")}),
incumbent AS (FROM rounded WHERE model_version = {latest_version_in_stage_sql("Production")}),
verdict AS (
    SELECT c.model_version, CASE
        WHEN c.accuracy < 0.90 OR c.f1_macro < 0.85 OR c.auc_ovr < 0.95 THEN 'failed_gate'
        WHEN c.accuracy < i.accuracy OR c.f1_macro < i.f1_macro OR c.auc_ovr < i.auc_ovr
            THEN 'worse'
        ELSE 'promoted' END AS decision
    FROM candidate AS c LEFT JOIN incumbent AS i ON true
)
SELECT model_version, v.stage AS previous_stage,
    CASE WHEN decision = 'promoted' THEN 'Production'
        WHEN v.stage = 'Production' AND (SELECT decision FROM verdict) = 'promoted' THEN 'Archived'
        ELSE v.stage END AS stage,
    decision, accuracy, f1_macro, auc_ovr
FROM model_versions AS v
LEFT JOIN verdict USING (model_version)
LEFT JOIN (FROM candidate UNION ALL FROM incumbent) USING (model_version)
"""
