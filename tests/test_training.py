"""Tests for splitting, fitting and training jobs, using reference fits and held-out data."""

import json
import math
from contextlib import suppress
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.models.forest import ForestSettings, fit_forest
from featurelab.models.registry import ModelRegistry
from featurelab.models.scoring import load_model
from featurelab.operators.cleaning import distinct_rows
from featurelab.operators.scaling import Scaler
from featurelab.operators.splitting import split_exactly
from featurelab.plans.clicks import sql as clicks_sql
from featurelab.plans.clicks.encoders import FIT_CUTOFF
from featurelab.plans.labelled.samples import (
    load_valid_samples,
    split_exact_size,
    write_model_inputs,
)
from featurelab.plans.scoring import sql as scoring_sql
from featurelab.plans.scoring.requests import (
    run_scoring_job,
    score_requests_with_forest,
)
from featurelab.plans.training import workflow
from featurelab.plans.training.categories import train_on_text_labels
from featurelab.plans.training.coefficients import train_logistic, train_multinomial
from featurelab.plans.training.forests import compare_forest_with_logistic, train_forest
from featurelab.plans.training.promotion import run_promotion_job
from featurelab.plans.training.spend import SpendModel, train_on_click_features
from featurelab.schemas import CLICK_KEY, CLICK_MEASURES, FLOWER_MEASURES
from featurelab.sources import files
from featurelab.sources.synthetic import synthetic_clicks
from featurelab.sources.tables import load_table
from featurelab.sources.workspace import get_shared_folder
from featurelab.streaming.serving import stream_forest_answers
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    collect_records,
    run_sql,
    tuples,
    write_tables,
)

COEFFICIENT_COLUMNS = ["intercept", *[f"w_{name}" for name in FLOWER_MEASURES]]


@pytest.fixture(scope="module")
def flowers(awkward):
    return brute_force.extract_valid_samples(awkward["flower_samples"])


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def last_folder(spark):
    """Return a function that finds the most recently modified output folder with a given prefix."""
    return lambda prefix: max(
        Path(get_shared_folder(spark)).glob(f"{prefix}-*"),
        key=lambda path: path.stat().st_mtime_ns,
    )


def columns(df, order_by, *names):
    table = df.orderBy(order_by).toArrow()
    return [np.array(table[name].to_pylist()) for name in names]


def assert_metrics_match(row, weights, x, y):
    expected = brute_force.metrics(brute_force.probabilities(weights, x), y)
    assert {name: row[name] for name in expected} == pytest.approx(expected, abs=0.005)
    assert row["n_test"] == len(y) and all(
        row[name] == round(row[name], 4) for name in expected
    )


def test_scaler_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = make_df(spark, "x double, same double", [(0.0, 0.1), (1.0, 0.1), (2.0, 0.1)])
    scaler = Scaler.from_json(
        json.loads(json.dumps(Scaler.fit(df, ["x", "same"]).to_json()))
    )
    max_zscore = pytest.approx(math.sqrt(1.5))
    assert tuples(scaler.standardize(df))[1:] == [(0.0, 0.0), (max_zscore, 0.0)]
    assert [row[2:] for row in tuples(scaler.minmax_scale(df))] == [
        (0, 0),
        (0.5, 0),
        (1, 0),
    ]


@pytest.mark.parametrize("n_rows", [0, 1, 5, 6, 50_001])
def test_exact_split_holds_out_20_percent_rounded_up(spark, n_rows):
    split_df = split_exactly(spark.range(n_rows), "id")
    assert split_df.filter("split_name = 'test'").count() == -(-n_rows // 5)


def test_exact_split_is_independent_of_row_order_and_partitioning(spark, awkward_dir):
    result = split_exact_size(spark, awkward_dir)
    split_names, n_test = columns(result, "sample_id", "split_name", "n_test")
    is_test = split_names == "test"
    assert set(n_test) == {is_test.sum()} == {340}
    assert abs(is_test[:850].mean() - 0.2) < 1 / math.sqrt(850)
    repartitioned_df = result.select("sample_id", "target").repartition(7)
    assert_same_rows(split_exactly(repartitioned_df, "sample_id"), result)


@pytest.mark.parametrize("ids", [[], ["a"], ["a", "b"]])
def test_deduplication_treats_signed_zeros_as_equal(spark, ids):
    df = make_df(
        spark, "a int, b int, x double", [(2, 1, 0.0), (1, 2, -0.0), (3, 0, 0.0)]
    )
    assert tuples(distinct_rows(df.select(*ids, "x"), ids)) == [
        (*(1, 2)[: len(ids)], 0.0)
    ]


def test_one_vs_rest_converges_to_reference_optimum(spark, awkward_dir, flowers):
    _, raw, y = flowers
    x = brute_force.build_design_matrix(raw, raw)
    names = ("n_positive", "objective", "iterations", *COEFFICIENT_COLUMNS)
    n_positive, objective, iterations, *weights = columns(
        train_logistic(spark, awkward_dir), "class_id", *names
    )
    recomputed = brute_force.one_vs_rest_objectives(np.transpose(weights), x, y)
    optimum = brute_force.one_vs_rest_objectives(
        brute_force.fit_one_vs_rest(x, y), x, y
    )
    assert objective == pytest.approx(recomputed, rel=1e-9)
    assert objective == pytest.approx(optimum, rel=1e-5)
    assert list(n_positive) == list(np.bincount(y)) and iterations.max() < 15


def test_multinomial_converges_to_reference_optimum(spark, awkward_dir, flowers):
    _, raw, y = flowers
    x = brute_force.build_design_matrix(raw, raw)
    result = train_multinomial(spark, awkward_dir)
    objective, *weights = columns(result, "class_id", "objective", *COEFFICIENT_COLUMNS)
    optimum = brute_force.multinomial_objective(brute_force.fit_multinomial(x, y), x, y)
    assert objective == pytest.approx(
        brute_force.multinomial_objective(np.transpose(weights), x, y)
    )
    assert objective == pytest.approx(optimum, rel=1e-5)
    assert abs(weights[0].sum()) < 1e-9


def test_text_label_probabilities_match_reference_fit(spark, any_dir, last_folder):
    clicks = run_sql(
        any_dir, f"{clicks_sql.CLEAN_CLICKS} ORDER BY user_id, product_id, click_ts"
    )
    deduped = {}
    for row in collect_records(clicks):
        if row["product_category"] not in (
            None,
            "",
            "NA",
            "N/A",
            "NaN",
            "nan",
            "NULL",
            "null",
        ):
            deduped.setdefault(
                tuple(row[name] for name in (*CLICK_MEASURES, "product_category")), row
            )
    raw = np.array([key[:-1] for key in deduped])
    labels = np.array([key[-1] for key in deduped], object)
    user_ids = [row["user_id"] for row in deduped.values()]
    is_test = (brute_force.hash_buckets(user_ids) < 20) & [
        user_id is not None for user_id in user_ids
    ]
    x = brute_force.build_design_matrix(raw, raw)
    classes = sorted(set(labels[~is_test]))
    weights = [
        brute_force.fit_binary_newton(x[~is_test], labels[~is_test] == label)
        for label in classes
    ]
    expected = brute_force.probabilities(np.array(weights), x[is_test])
    actual = {row[:3]: row[3:] for row in tuples(train_on_text_labels(spark, any_dir))}
    assert len(actual) == is_test.sum() > 0
    for row, expected_probs in zip(np.array([*deduped.values()])[is_test], expected):
        target, prediction, *actual_probs = actual[
            tuple(row[name] for name in CLICK_KEY)
        ]
        assert (target, prediction) == (
            row["product_category"],
            classes[expected_probs.argmax()],
        )
        target_prob = dict(zip(classes, expected_probs)).get(target, 0)
        assert actual_probs == pytest.approx(
            [expected_probs.max(), target_prob], rel=0.002, abs=1e-5
        )
    [run_path] = last_folder("category-model").glob("models/*/run.json")
    accuracy = np.mean(
        [target == prediction for target, prediction, *_ in actual.values()]
    )
    assert json.loads(run_path.read_text())["accuracy"] == pytest.approx(
        accuracy, abs=1e-4
    )


def test_text_label_training_returns_no_rows_for_empty_input(spark, empty_dir):
    assert train_on_text_labels(spark, empty_dir).collect() == []


def test_saved_scaler_is_fitted_on_train_split(spark, awkward_dir, flowers, tmp_path):
    write_model_inputs(load_valid_samples(spark, awkward_dir), str(tmp_path))
    scaler = Scaler.from_json(json.loads((tmp_path / "scaler.json").read_text()))
    x_train = flowers[1][brute_force.hash_buckets(flowers[0]) >= 20]
    expected = np.transpose(
        [stat_fn(x_train, 0) for stat_fn in (np.min, np.max, np.mean, np.std)]
    )
    assert np.array(
        [scaler.spreads[name] for name in FLOWER_MEASURES]
    ) == pytest.approx(expected)


def test_saved_coefficients_match_query_output(spark, awkward_dir, last_folder):
    rows = collect_records(train_logistic(spark, awkward_dir))
    saved = load_model(spark, str(last_folder("logistic-model")))
    assert saved.coefficients == {
        row["class_id"]: [*map(row.get, COEFFICIENT_COLUMNS)] for row in rows
    }
    assert list(saved.scaler.spreads) == saved.features == list(FLOWER_MEASURES)


def test_batch_scoring_writes_rejected_requests(spark, awkward_dir, tmp_path):
    run_scoring_job(
        load_table(spark, awkward_dir, "scoring_requests"), awkward_dir, str(tmp_path)
    )
    errors_sql = f"SELECT request_id, received_ts, error AS reason FROM ({scoring_sql.VALIDATED})"
    expected = run_sql(awkward_dir, f"{errors_sql} WHERE error IS NOT NULL")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rejected"), expected)


def test_forest_accuracy_meets_nearest_centroid_baseline(spark, awkward, awkward_dir):
    ids, x, y = brute_force.extract_valid_samples(
        awkward["flower_samples"], distinct=False
    )
    names = ("sample_id", "prediction", "confidence", "proba_0", "proba_1", "proba_2")
    result = train_forest(spark, awkward_dir)
    scored_ids, prediction, confidence, *scores = columns(result, "sample_id", *names)
    assert list(scored_ids) == list(ids) and np.sum(scores, axis=0) == pytest.approx(1)
    assert (prediction == np.argmax(scores, axis=0)).all()
    assert (confidence == np.max(scores, axis=0)).all()
    assert (prediction == y).mean() >= (
        brute_force.predict_nearest_centroid(x, y, x) == y
    ).mean()


def test_forest_save_round_trips_and_only_overwrites_forest_models(spark, tmp_path):
    df = make_df(
        spark, "b double, a double, target int", [(i, -i, i // 10) for i in range(20)]
    )
    model_dir = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        load_model(spark, model_dir)
    for n_trees in (2, 3):
        fitted = fit_forest(df, ["a", "b"], ForestSettings(n_trees))
        fitted.save(spark, model_dir)
    loaded = load_model(spark, model_dir)
    assert (loaded.features, loaded.classes) == (["a", "b"], [0, 1, 2])
    assert tuples(loaded.transform(df)) == tuples(fitted.transform(df))
    with pytest.raises(FileExistsError):
        fitted.save(spark, str(tmp_path))


def test_seeded_forest_is_deterministic_and_survives_failed_overwrite(
    spark, awkward_dir, tmp_path, set_conf, monkeypatch
):
    samples = load_valid_samples(spark, awkward_dir)
    scores = []
    for n_partitions in (3, 4):
        set_conf("spark.sql.shuffle.partitions", str(n_partitions))
        forest = fit_forest(
            samples.repartition(n_partitions), FLOWER_MEASURES, ForestSettings(5, 4)
        )
        scores.append(tuples(forest.transform(samples).drop("class_scores")))
    assert scores[0] == scores[1]
    forest.save(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_json", Mock(side_effect=OSError("power cut")))
        fit_forest(samples, FLOWER_MEASURES, ForestSettings(1, 1)).save(
            spark, str(tmp_path)
        )
    loaded = load_model(spark, str(tmp_path))
    assert loaded.settings == ForestSettings(5, 4, n_partitions=8)
    assert tuples(loaded.transform(samples).drop("class_scores")) == scores[0]


@pytest.mark.parametrize("query", [score_requests_with_forest, stream_forest_answers])
def test_forest_scores_valid_requests_and_returns_null_for_invalid(
    spark, awkward, awkward_dir, query
):
    expected = collect_records(
        run_sql(awkward_dir, f"{scoring_sql.VALIDATE_REQUESTS} ORDER BY request_id")
    )
    names = ("request_id", "is_valid", "prediction", "confidence")
    ids, is_valid, prediction, confidence = columns(
        query(spark, awkward_dir), "request_id", *names
    )
    assert [*zip(ids, is_valid)] == [
        (row["request_id"], row["error"] is None) for row in expected
    ]
    assert {*prediction[~is_valid], *confidence[~is_valid]} == {None} and min(
        confidence[is_valid]
    ) >= 1 / 3
    _, x, y = brute_force.extract_valid_samples(
        awkward["flower_samples"], distinct=False
    )
    x_requests = np.array(
        [[row[n] for n in FLOWER_MEASURES] for row in expected if not row["error"]]
    )
    assert (
        prediction[is_valid] == brute_force.predict_nearest_centroid(x, y, x_requests)
    ).mean() > 0.9


def test_forest_and_logistic_meet_baseline_accuracy_on_test_split(
    spark, any_dir, last_folder
):
    ids, raw, y = brute_force.extract_valid_samples(
        collect_records(run_sql(any_dir, "FROM flower_samples"))
    )
    x = brute_force.build_design_matrix(raw, raw)
    is_test = brute_force.hash_buckets(ids) < 20
    baseline = (
        brute_force.predict_nearest_centroid(x[~is_test], y[~is_test], x[is_test])
        == y[is_test]
    )
    result = compare_forest_with_logistic(spark, any_dir)
    scored_ids, *predictions = columns(
        result, "sample_id", "sample_id", "forest_class", "logistic_class"
    )
    assert list(scored_ids) == list(ids[is_test])
    assert all(
        (y_pred == y[is_test]).mean() >= baseline.mean() - 0.02
        for y_pred in predictions
    )
    metrics_df = spark.read.parquet(f"{last_folder('model-comparison')}/metrics")
    accuracies = [(y_pred == y[is_test]).mean() for y_pred in predictions]
    assert columns(metrics_df, "model", "accuracy")[0] == pytest.approx(
        accuracies, abs=1e-4
    )


def test_spend_model_auc_meets_product_mean_baseline_after_cutoff(spark, medium_dir):
    clicks = run_sql(medium_dir, clicks_sql.CLEAN_CLICKS).to_pandas()
    train = clicks[clicks.click_ts < FIT_CUTOFF]
    test = clicks[clicks.click_ts >= FIT_CUTOFF]
    result = train_on_click_features(spark, medium_dir).toArrow().to_pandas()
    scored = test.merge(result, on=list(CLICK_KEY), validate="one_to_one")
    is_high_spend = (scored.purchase_amt > train.purchase_amt.mean()).to_numpy()
    assert len(scored) == len(test) == len(result)
    assert (scored.high_spend == is_high_spend).all() and scored.score.between(
        0, 1
    ).all()
    product_means = train.groupby("product_id", dropna=False).purchase_amt.mean()
    baseline = (
        scored.product_id.map(product_means)
        .fillna(train.purchase_amt.mean())
        .to_numpy()
    )
    assert (
        brute_force.auc(scored.score.to_numpy(), is_high_spend)
        >= brute_force.auc(baseline, is_high_spend) - 0.01
    )


def test_spend_model_learns_injected_signal_in_edge_case_data(spark, awkward, tmp_path):
    def inject_signal(row):
        has_valid_amount = (
            row["purchase_amt"] is not None and 0 < row["purchase_amt"] < math.inf
        )
        amount = 20.0 if row["product_category"] in ("food", None) else 2.0
        return {**row, "purchase_amt": amount} if has_valid_amount else row

    data_dir = write_tables(
        tmp_path, click_log=map(inject_signal, awkward["click_log"])
    )
    result = train_on_click_features(spark, data_dir).toArrow()
    expected = run_sql(data_dir, clicks_sql.TRANSFORM_LATER_CLICKS)
    assert_same_rows(result.select(CLICK_KEY), expected.select(CLICK_KEY))
    assert (
        brute_force.auc(result["score"].to_numpy(), result["high_spend"].to_numpy())
        > 0.99
    )


def test_reloaded_spend_model_scores_are_independent_of_purchase_amount(
    spark, tmp_path
):
    clicks = synthetic_clicks(spark, 300, 2).withColumn(
        "product_id", F.col("product_id") % 5
    )
    fitted = SpendModel.fit(clicks, str(tmp_path))
    scoring_df = clicks.withColumns(
        {"user_id": F.lit(None).cast("bigint"), "device_type": F.lit("new")}
    )
    high_amount_df = scoring_df.withColumn("purchase_amt", F.lit(1e6))
    result = SpendModel.load(spark, str(tmp_path)).score(high_amount_df)
    assert tuples(result.drop("high_spend")) == tuples(
        fitted.score(scoring_df).drop("high_spend")
    )


def test_model_passing_validation_replaces_staging_version(spark, awkward_dir):
    initial_stages = dict(
        tuples(run_sql(awkward_dir, "SELECT model_version, stage FROM model_versions"))
    )
    *old_rows, new_row = tuples(workflow.prepare_train_register(spark, awkward_dir))
    expected_stages = {
        version: stage.replace("Staging", "Archived")
        for version, stage in initial_stages.items()
    }
    assert old_rows == [
        (version, stage, False, None, None, None)
        for version, stage in expected_stages.items()
    ]
    assert (
        new_row[:3] == (max(initial_stages) + 1, "Staging", True)
        and min(new_row[3:]) >= 0.9
    )


@pytest.mark.parametrize(
    ("rival_c", "decision"), [(0.02, "promoted"), (100.0, "worse")]
)
def test_promotion_is_idempotent_and_rejects_model_worse_than_production(
    spark, awkward, flowers, tmp_path, monkeypatch, rival_c, decision
):
    _, raw, y = flowers
    x = np.column_stack([np.ones(len(raw)), raw])
    stages = ["Production", "Staging", "Staging"]
    weights = [
        {
            "model_version": version,
            "class_id": k,
            **dict(zip(COEFFICIENT_COLUMNS, coefs)),
        }
        for version, reg_c in enumerate([rival_c, 100.0, 0.5])
        for k, coefs in enumerate(
            brute_force.fit_binary_newton(x, y == k, reg_c) for k in range(3)
        )
    ]
    data_dir = write_tables(
        tmp_path / "data",
        flower_samples=awkward["flower_samples"],
        model_versions=[
            {"model_version": v, "stage": stage} for v, stage in enumerate(stages)
        ],
        model_weights=weights,
    )
    job_args = (
        load_table(spark, data_dir, "flower_samples"),
        data_dir,
        str(tmp_path),
        "why",
        "a",
    )
    with monkeypatch.context() as patch, suppress(OSError):
        patch.setattr(ModelRegistry, "promote", Mock(side_effect=OSError("power cut")))
        run_promotion_job(*job_args)
    for _ in range(2):
        result, report = run_promotion_job(*job_args)
        assert report["decision"] == decision and bool(report["failures"]) == (
            decision == "worse"
        )
        assert_same_rows(result, run_sql(data_dir, scoring_sql.PROMOTE_STAGING_MODEL))
    promoted = (
        ModelRegistry(spark, f"{tmp_path}/registry").read().dropna(subset="promoted_ts")
    )
    expected = [(2, "why")] if decision == "promoted" else []
    assert tuples(promoted.select("model_version", "description")) == expected
