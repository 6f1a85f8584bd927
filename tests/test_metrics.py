"""Tests for metrics and the quality gate against hand-computed values and pairwise AUC."""

from collections import defaultdict

import numpy as np
import pytest

from featurelab.operators import metrics
from featurelab.operators.gate import apply_gate
from featurelab.plans.runs import sql
from featurelab.plans.runs.logged import get_gate_failures
from featurelab.plans.runs.scored import approx_class_auc, upsert_gate_results
from featurelab.sources.tables import load_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    collect_records,
    run_sql,
    tuples,
    utc,
    write_tables,
)


def make_scores_df(spark, rows):
    df = make_df(spark, "run int, target int, class_scores array<double>", rows)
    return metrics.keep_valid_scores(df)


def test_metrics_match_hand_computed_values(spark):
    class_scores = {0: [0.8, 0.1, 0.1], 1: [0.1, 0.8, 0.1], 2: [0.1, 0.1, 0.8]}
    pairs = [(0, 0), (0, 2), (1, 1), (2, 2)]
    scores_df = make_scores_df(
        spark, [(1, target, class_scores[prediction]) for target, prediction in pairs]
    )
    expected = (1, 4, 0.75, 7 / 9, (3 / 4 + 1 + 5 / 6) / 3)
    assert tuples(metrics.holdout_metrics(scores_df, ["run"])) == [
        pytest.approx(expected)
    ]
    assert tuples(metrics.train_loss(scores_df, ["run"])) == [(1, 4, 1.0)]


def test_bucketed_auc_is_exact_with_many_ties_and_narrow_score_range(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(3, size=6_000)
    scores = 0.5 + 1e-9 * (rng.random((6_000, 3)) + 0.3 * np.eye(3)[y])
    scores[rng.random((6_000, 3)) < 0.5] = 0.5 + 6e-10
    scores[:, 2] = 0.25
    scores_df = make_scores_df(
        spark, [(1, int(k), row) for k, row in zip(y, scores.tolist())]
    ).repartition(5)
    result = tuples(metrics.class_metrics(scores_df, ["run"]).select("class_id", "auc"))
    expected = [brute_force.auc(scores[:, k], y == k) for k in range(3)]
    assert [auc for _, auc in result] == pytest.approx(expected, abs=1e-12)
    assert expected[2] == 0.5


def test_approx_auc_is_within_error_bound(spark, awkward_dir):
    rows_by_run = defaultdict(list)
    for row in collect_records(run_sql(awkward_dir, sql.USABLE_SCORES)):
        if row["split_name"] == "test" and all(
            0 <= score <= 1 for score in row["class_scores"]
        ):
            rows_by_run[row["run_id"]].append(row)
    result = tuples(approx_class_auc(spark, awkward_dir))
    assert [row[:2] for row in result] == [
        (run_id, k) for run_id in sorted(rows_by_run) for k in range(3)
    ]
    for run_id, label, n_positive, n_negative, estimate in result:
        score = np.array([row["class_scores"][label] for row in rows_by_run[run_id]])
        is_positive = np.array([row["target"] == label for row in rows_by_run[run_id]])
        assert (n_positive, n_negative) == (is_positive.sum(), (~is_positive).sum())
        if n_positive and n_negative:
            score_diffs = np.abs(score[is_positive][:, None] - score[~is_positive])
            error_bound = ((score_diffs > 0) & (score_diffs < 0.001)).mean() + 1e-12
            assert abs(estimate - brute_force.auc(score, is_positive)) <= error_bound
        else:
            assert estimate is None


def test_gate_passes_at_threshold_and_fails_on_missing_metric(spark):
    rows = [(0.90, 0.85, 0.95), (0.90, 0.8499, None)]
    result_df = apply_gate(
        make_df(spark, "accuracy double, f1_macro double, auc_ovr double", rows)
    )
    expected = [
        (0.90, 0.8499, 0.0, False, "f1_macro,auc_ovr"),
        (0.90, 0.85, 0.95, True, ""),
    ]
    assert tuples(result_df) == expected


def test_gate_failure_messages_include_value_and_threshold(spark, tmp_path):
    logged_metrics = {"accuracy": 0.5, "f1_macro": 0.9}
    metric_rows = [
        {
            "run_id": 1,
            "metric_name": name,
            "metric_value": value,
            "logged_ts": utc("2024-01-01"),
        }
        for name, value in logged_metrics.items()
    ]
    data_dir = write_tables(
        tmp_path, training_runs=[{"run_id": 1}], run_metrics=metric_rows
    )
    expected = ["accuracy is 0.5, below 0.9", "auc_ovr is 0.0, below 0.95"]
    assert get_gate_failures(spark, data_dir, 1) == expected
    assert get_gate_failures(spark, data_dir, 1, {"accuracy": 0.5}) == []
    with pytest.raises(LookupError, match="unknown run id 2"):
        get_gate_failures(spark, data_dir, 2)


def test_rerunning_gate_upserts_one_result_per_metric(spark, sample_dir, tmp_path):
    scores_df = load_table(spark, sample_dir, "run_scores")
    upsert_gate_results(scores_df.filter("target = 0"), str(tmp_path))
    result_df = upsert_gate_results(scores_df, str(tmp_path))
    assert_same_rows(result_df, run_sql(sample_dir, sql.GATE_SCORED_RUNS))
