"""Tests that random forest training cost stays bounded as input grows, without dropping rows."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from featurelab.models.forest import ForestSettings, fit_forest
from featurelab.models.scoring import load_model
from featurelab.operators.bins import WEIGHT_COL, fit_bins
from featurelab.plans.training.forests import compare_model_families
from tests.support import make_df, tuples


@pytest.fixture
def forest_weights(monkeypatch):
    """Capture the training row weights of each RandomForestClassifier.fit call."""
    original_fit = RandomForestClassifier.fit
    captured_weights = []

    def spy_fit(classifier, df):
        weight = F.col(WEIGHT_COL) if classifier.isSet("weightCol") else F.lit(1)
        captured_weights.append(np.ravel(df.select(weight).collect()))
        return original_fit(classifier, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    return captured_weights


def make_three_class_df(spark, n_rows):
    columns = (
        f"id / {n_rows} AS a",
        "sin(id) AS b",
        f"int(3 * id / {n_rows}) AS target",
    )
    return spark.range(n_rows).selectExpr(*columns)


def test_forest_aggregates_all_input_into_bounded_number_of_weighted_rows(
    spark, forest_weights, tmp_path
):
    train_df = make_three_class_df(spark, 30_000)
    settings = ForestSettings(5, 6, max_bins=6, min_draws=500)
    forest = fit_forest(train_df, ["b", "a"], settings)
    [weights] = forest_weights
    assert weights.sum() == pytest.approx(30_000) and weights.max() <= 30_000 / 500
    assert 500 <= len(weights) <= 500 + 6 * 6

    forest.save(spark, str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    test_df = make_three_class_df(spark, 100)
    assert (loaded_model.features, loaded_model.classes) == (["b", "a"], [0, 1, 2])
    assert (
        loaded_model.transform(train_df).filter("prediction = target").count() == 30_000
    )
    refit_model = fit_forest(train_df.repartition(3), ["b", "a"], settings)
    assert tuples(loaded_model.transform(test_df)) == tuples(
        refit_model.transform(test_df)
    )
    null_feature_df = make_df(spark, "a double, b double", [(0.5, None)])
    assert tuples(loaded_model.transform(null_feature_df)) == [
        (0.5, None, None, None, None)
    ]


def test_bins_use_exact_quantiles_and_isolate_rare_value(spark):
    df = spark.range(4_000).selectExpr(
        "id", "if(id = 7, 0, 10) AS rare", "3 AS constant"
    )
    splits = fit_bins(df, df.columns, 4).getSplitsArray()
    expected = [[999.5, 1999.5, 2999.5], [5.0], []]
    assert [bin_edges[2:-1] for bin_edges in splits] == [*map(pytest.approx, expected)]


def test_model_comparison_aggregates_all_train_rows_and_excludes_test_rows(
    spark, forest_weights, tmp_path
):
    samples = spark.range(6_000).selectExpr(
        "id AS sample_id",
        "id / 10 AS sepal_length",
        "sin(id) AS sepal_width",
        "id / 20 AS petal_length",
        "double(id div 2000) AS petal_width",
        "int(id div 2000) AS target",
    )
    settings = ForestSettings(5, 6, max_bins=6, min_draws=200)
    predictions = compare_model_families(samples, str(tmp_path), settings)
    [weights], n_test = forest_weights, predictions.count()
    assert weights.sum() == pytest.approx(6_000 - n_test) and len(weights) < 300
    assert predictions.filter("forest.prediction = target").count() > 0.99 * n_test
