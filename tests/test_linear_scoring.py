"""Tests for linear model scoring with many classes."""

import re

import numpy as np
import pytest

from featurelab.models.linear import LinearModel, score_with_all_models
from featurelab.sources.workspace import stage
from tests import brute_force
from tests.support import collect_records

# Methods with more bytes of bytecode than this are interpreted by the JVM, not JIT-compiled.
JIT_METHOD_SIZE_LIMIT = 8_000


def test_multiclass_scoring_codegen_stays_under_jit_limit(spark, capsys):
    weights = np.random.default_rng(5).normal(size=(16, 4))
    model = LinearModel(["a", "b", "c"], dict(enumerate(weights.tolist())))
    df = stage(
        spark.range(50).selectExpr("sin(id) AS a", "cos(id) AS b", "id / 50 AS c")
    )
    scored_df = score_with_all_models(df, [model])
    scored_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT

    result = collect_records(scored_df)
    x = np.array([[1, row["a"], row["b"], row["c"]] for row in result])
    expected = brute_force.probabilities(weights, x)
    assert np.array([row["class_scores"] for row in result]) == pytest.approx(expected)
    assert [row["prediction"] for row in result] == list(expected.argmax(axis=1))
    assert all(row["confidence"] == max(row["class_scores"]) for row in result)
