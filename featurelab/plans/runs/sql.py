"""DuckDB reference SQL for the exact queries on training runs."""

USABLE_SCORES = """
SELECT DISTINCT *, (list_position(class_scores, list_max(class_scores)) - 1)::INT AS prediction
FROM run_scores
WHERE target IN (0, 1, 2) AND len(class_scores) = 3
    AND isfinite(class_scores[1]) AND isfinite(class_scores[2]) AND isfinite(class_scores[3])
"""

_TEST_SCORES_BY_CLASS = f"""
SELECT run_id, class_id, target, prediction, class_scores[class_id + 1] AS score
FROM ({USABLE_SCORES}), (VALUES (0), (1), (2)) AS classes(class_id)
WHERE split_name = 'test'
"""


def class_metrics_sql(scores_by_class: str) -> str:
    """Build SQL for each run's per-class metrics, computing AUC from the rank sum of positives."""
    return f"""
    WITH ranked AS (
        SELECT *, rank() OVER (PARTITION BY run_id, class_id ORDER BY score)
            + (count(*) OVER (PARTITION BY run_id, class_id, score) - 1) / 2 AS mid_rank
        FROM ({scores_by_class})
    ),
    counts AS (
        SELECT run_id, class_id,
            count(*) FILTER (target = class_id AND prediction = class_id) AS tp,
            count(*) FILTER (target <> class_id AND prediction = class_id) AS fp,
            count(*) FILTER (target = class_id AND prediction <> class_id) AS fn,
            count(*) FILTER (target <> class_id) AS negatives,
            sum(mid_rank) FILTER (target = class_id AND score IS NOT NULL) AS rank_sum,
            count(score) > 0 AS is_scored
        FROM ranked
        GROUP BY run_id, class_id
    )
    SELECT run_id, class_id, tp, fp, fn, tp / nullif(tp + fp, 0) AS class_precision,
        tp / nullif(tp + fn, 0) AS class_recall, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
        (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * negatives, 0) AS auc,
        is_scored
    FROM counts
    """


def holdout_metrics_sql(scores_by_class: str) -> str:
    """Build SQL for each run's row count, accuracy, macro F1 and mean AUC."""
    return f"""
    SELECT run_id, sum(tp + fn)::BIGINT AS n_rows, sum(tp) / sum(tp + fn) AS accuracy,
        avg(f1) AS f1_macro,
        CASE WHEN count(auc) = count(*) FILTER (is_scored) THEN avg(auc) END AS auc_ovr
    FROM ({class_metrics_sql(scores_by_class)})
    GROUP BY run_id
    """


CLASS_REPORT = (
    f"SELECT * EXCLUDE (is_scored) FROM ({class_metrics_sql(_TEST_SCORES_BY_CLASS)})"
)

EVALUATE_RUNS = f"""
SELECT run_id, n_train, n_test, accuracy, f1_macro, auc_ovr, train_loss
FROM (
    SELECT run_id, count(*) FILTER (split_name = 'train') AS n_train,
        count(*) FILTER (split_name = 'test') AS n_test,
        avg(pow(prediction - target, 2)) FILTER (split_name = 'train') AS train_loss
    FROM ({USABLE_SCORES})
    GROUP BY run_id
)
LEFT JOIN ({holdout_metrics_sql(_TEST_SCORES_BY_CLASS)}) USING (run_id)
"""

ROC_CURVES = f"""
SELECT DISTINCT run_id, class_id, score AS threshold,
    count(*) FILTER (target = class_id) OVER at_least AS tp,
    count(*) FILTER (target <> class_id) OVER at_least AS fp,
    tp / nullif(count(*) FILTER (target = class_id) OVER everything, 0) AS tpr,
    fp / nullif(count(*) FILTER (target <> class_id) OVER everything, 0) AS fpr
FROM ({_TEST_SCORES_BY_CLASS})
WINDOW everything AS (PARTITION BY run_id, class_id),
    at_least AS (PARTITION BY run_id, class_id ORDER BY score DESC)
"""

GATE_SCORED_RUNS = f"""
WITH logged AS (
    SELECT run_id, metric_name, threshold::DOUBLE AS threshold,
        round_even(round(10000 * coalesce([accuracy, f1_macro, auc_ovr][place], 0), 9), 0) / 10000
            AS metric_value
    FROM (SELECT DISTINCT run_id FROM run_scores)
    LEFT JOIN ({holdout_metrics_sql(_TEST_SCORES_BY_CLASS)}) USING (run_id),
        (VALUES (1, 'accuracy', 0.90), (2, 'f1_macro', 0.85), (3, 'auc_ovr', 0.95))
            AS gate(place, metric_name, threshold)
)
SELECT run_id, metric_name, metric_value, threshold, metric_value >= threshold AS metric_passed,
    bool_and(metric_value >= threshold) OVER (PARTITION BY run_id) AS run_passed
FROM logged
"""

_GATED_RUNS = """
WITH latest AS (
    SELECT run_id, metric_name, if(isfinite(metric_value), metric_value, 0) AS reading
    FROM run_metrics
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric_name ORDER BY logged_ts DESC, reading DESC
    ) = 1
),
measured AS (
    SELECT training_runs.*,
        coalesce(max(reading) FILTER (metric_name = 'accuracy'), 0) AS accuracy,
        coalesce(max(reading) FILTER (metric_name = 'f1_macro'), 0) AS f1_macro,
        coalesce(max(reading) FILTER (metric_name = 'auc_ovr'), 0) AS auc_ovr
    FROM training_runs LEFT JOIN latest USING (run_id)
    GROUP BY ALL
)
SELECT *, accuracy >= 0.90 AND f1_macro >= 0.85 AND auc_ovr >= 0.95 AS passed FROM measured
"""

QUALITY_GATE = f"""
SELECT run_id, accuracy, f1_macro, auc_ovr, passed,
    concat_ws(',', if(accuracy < 0.90, 'accuracy', NULL), if(f1_macro < 0.85, 'f1_macro', NULL),
        if(auc_ovr < 0.95, 'auc_ovr', NULL)) AS failures
FROM ({_GATED_RUNS})
"""

COMPARE_LOGGED_RUNS = f"""
SELECT reg_c, solver, count(*) AS n_runs, count(*) FILTER (passed) AS n_passed,
    avg(accuracy) AS avg_accuracy, avg(f1_macro) AS avg_f1_macro, avg(auc_ovr) AS avg_auc_ovr,
    max(accuracy) AS best_accuracy
FROM ({_GATED_RUNS})
WHERE run_status = 'completed'
GROUP BY reg_c, solver
"""

BEST_RUN_PER_DATA_VERSION = f"""
WITH runs AS (FROM ({_GATED_RUNS}) WHERE data_version IS NOT NULL),
best AS (
    FROM runs
    WHERE passed
    QUALIFY row_number() OVER (
        PARTITION BY data_version ORDER BY accuracy DESC, f1_macro DESC, auc_ovr DESC, run_id
    ) = 1
)
SELECT data_version, n_runs, n_passed, run_id, reg_c, solver, accuracy, f1_macro, auc_ovr
FROM (
    SELECT data_version, count(*) AS n_runs, count(*) FILTER (passed) AS n_passed
    FROM runs GROUP BY data_version
)
LEFT JOIN best USING (data_version)
"""
