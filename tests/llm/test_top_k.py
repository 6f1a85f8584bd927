import math
import random

import pytest

from featurelab.llm import sql
from featurelab.llm.queries import nearest_vectors
from featurelab.llm.top_k import quantize, search_top_k
from tests.llm.support import run_corpus_sql
from tests.support import assert_same_rows, make_df, physical_plan, tuples

SPARSE_VECTOR_SCHEMA = (
    "vec_id long, terms array<int>, weights array<long>, shard string, score string"
)


def test_query_matches_sql(spark, sample_dir):
    result_df = nearest_vectors(spark, sample_dir)
    assert_same_rows(result_df, run_corpus_sql(sample_dir, sql.NEAREST_VECTORS))
    assert "Join" not in physical_plan(result_df) and "Broadcast" not in physical_plan(
        result_df
    )


@pytest.mark.parametrize("postings_per_part", [40, 10**6])
def test_sparse_vectors_with_ties_match_brute_force(spark, postings_per_part):
    rng = random.Random(0)
    vectors = {
        vec_id: {
            term: rng.randint(-2, 2) for term in rng.sample(range(30), rng.randrange(6))
        }
        for vec_id in range(-20, 130)
    }
    vectors |= {vec_id: {0: 2, 1: 2} for vec_id in range(130, 200)}
    rows = [
        (vec_id, list(vector), list(vector.values()), "x", "x")
        for vec_id, vector in vectors.items()
    ]
    invalid_rows = [(None, [0], [9]), (510, [0, None], [9, 9]), (520, [0, 1], [9])]
    items_df = make_df(
        spark, SPARSE_VECTOR_SCHEMA, [*rows, rows[0], *invalid_rows, (500, None, None)]
    )
    vectors[500] = {}
    expected = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 10 == 0):
        scores = {
            vec_id: sum(
                weight * vector.get(term, 0)
                for term, weight in vectors[query_id].items()
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:7]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    result_df = search_top_k(
        items_df.filter("vec_id % 10 = 0"), items_df, 7, True, postings_per_part
    )
    assert tuples(result_df) == sorted(expected)


def test_skips_invalid_vectors_and_handles_fewer_than_k_candidates(spark):
    vectors = [
        [1.0, -0.0001],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [],
        [0.5, 1.0, 3.0],
    ]
    items_df = quantize(
        make_df(spark, "vec_id long, embedding array<double>", enumerate(vectors))
    )
    queries_df = items_df.filter("vec_id < 5")
    assert tuples(search_top_k(queries_df, items_df)) == [
        (0, 1, 6, 1024 * 512 - 1024),
        (0, 2, 5, 0),
    ]
    assert tuples(search_top_k(queries_df, queries_df)) == []
    assert search_top_k(queries_df, queries_df, skip_own_id=False).count() == 1
    assert tuples(search_top_k(items_df.limit(0), items_df)) == []
    assert tuples(search_top_k(items_df, items_df.limit(0))) == []
