import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featurelab.llm import corpus
from featurelab.llm.arrays import from_list_array, to_list_array
from featurelab.llm.texts import TextBatch, WordCache
from featurelab.sources.workspace import stage
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, words_of
from tests.support import make_df, physical_plan, tuples


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab é\n\t\x00", max_size=40), max_size=8))
def test_splits_words_and_hashes_by_content(column):
    batch = TextBatch(pa.array(["skipped", *column], pa.string()).slice(1))
    starts, ends, offsets = batch.words()
    words = batch.slices(starts, ends).to_pylist()
    assert [words[a:b] for a, b in zip(offsets, offsets[1:])] == list(
        map(words_of, column)
    )
    hashes = batch.hashes(starts, ends).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))


def test_bare_words_excludes_ascii_and_multibyte_punctuation():
    batch = TextBatch(pa.array(["«Où» est-il? “x1”…", "end"]))
    starts, ends, _ = batch.bare_words()
    assert batch.slices(starts, ends).to_pylist() == ["Où", "est", "il", "x1", "end"]


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_word_cache_returns_correct_values_after_overflow(monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr(
            TextBatch, "hashes", lambda _, start, end: (end - start).view(np.uint64)
        )

    def to_digits(words):
        return [list(map(int, word)) for word in words.to_pylist()]

    cache = WordCache(
        lambda misses: from_list_array(
            pa.array(to_digits(misses), pa.list_(pa.int8()))
        ),
        np.int8,
        90,
    )
    rng = random.Random(0)
    for size in [40, 40, 40, 0, 300] * 8:
        numbers = [
            str(rng.randrange(150)) * rng.choice([1] * 20 + [500]) for _ in range(size)
        ]
        words = pa.array(numbers, pa.large_string())
        assert to_list_array(*cache(words)).to_pylist() == to_digits(words)


@pytest.mark.parametrize("bitmap_words", [1, corpus.BITMAP_WORDS])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_bitmap_join_matches_plain_join_regardless_of_saturation(
    spark, monkeypatch, how, bitmap_words
):
    monkeypatch.setattr(corpus, "BITMAP_WORDS", bitmap_words)
    docs_df = make_documents_df(
        spark,
        [*enumerate(EDGE_CASE_TEXTS * 10, start=-9), (None, "no id"), (3, "again")],
    )
    lookup_df = spark.range(-30, 90, 3).selectExpr("id AS doc_id", "2 * id AS twice")
    assert tuples(corpus.join_with_bitmap_filter(docs_df, lookup_df, how)) == tuples(
        docs_df.join(lookup_df, "doc_id", how)
    )


def test_bitmap_join_scans_once_when_id_count_exceeds_bitmap_size(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BITMAP_WORDS", 1)
    docs_df = stage(make_documents_df(spark, enumerate(["text"] * 70)))
    unmatched_df = corpus.join_with_bitmap_filter(
        docs_df, spark.range(65).toDF("doc_id"), "left_anti"
    ).select("doc_id")
    assert physical_plan(unmatched_df).count(
        "FileScan"
    ) == 1 and "Broadcast" not in physical_plan(unmatched_df)
    assert tuples(unmatched_df) == [(doc_id,) for doc_id in range(65, 70)]


def test_deduplicate_by_id_keeps_minimum_row(spark):
    df = make_df(
        spark, "place string, doc_id long", [(None, 1), ("b", 1), ("a", 1), ("c", None)]
    )
    assert tuples(corpus.deduplicate_by_id(df)) == [("a", 1)]
