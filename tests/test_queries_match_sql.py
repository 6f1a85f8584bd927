"""Test that each deterministic query matches its reference SQL."""

import pytest

from featurelab.catalog import QUERIES
from featurelab.plans.clicks import sql as clicks_sql
from featurelab.plans.labelled import sql as labelled_sql
from featurelab.plans.runs import sql as runs_sql
from featurelab.plans.scoring import sql as scoring_sql
from featurelab.streaming import sql as streaming_sql
from tests.support import assert_same_rows, run_sql, write_tables

STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (clicks_sql, labelled_sql, runs_sql, scoring_sql, streaming_sql)
    if hasattr(module, name.upper())
}
QUERIES_REJECTING_EMPTY_INPUT = {"clean_clicks", "click_features", "preview_clicks"}


def assert_matches_sql(spark, data_dir, name):
    actual = QUERIES[name](spark, data_dir).toArrow()
    expected = run_sql(data_dir, STATEMENTS[name])
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)
    return actual.num_rows


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert assert_matches_sql(spark, awkward_dir, name) > 0


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_or_raises_on_empty_tables(spark, empty_dir, name):
    if name in QUERIES_REJECTING_EMPTY_INPUT:
        with pytest.raises(ValueError, match="empty"):
            QUERIES[name](spark, empty_dir)
    else:
        assert_matches_sql(spark, empty_dir, name)


@pytest.mark.parametrize(
    "name", [n for n, sql in STATEMENTS.items() if "model_versions" in sql]
)
def test_matches_sql_without_promoted_model(spark, awkward, tmp_path, name):
    staged = [
        {**row, "stage": "Staging", "promoted_ts": None}
        for row in awkward["model_versions"]
    ]
    assert_matches_sql(
        spark, write_tables(tmp_path, **awkward | {"model_versions": staged}), name
    )
