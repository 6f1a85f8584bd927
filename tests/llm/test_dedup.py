import random
import re
from collections import defaultdict
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from featurelab.llm import phrase_automata, sql, token_groups
from featurelab.llm.components import contract_to_stars, connected_components
from featurelab.llm.corpus import load
from featurelab.llm.exact_dedup import find_exact_duplicates
from featurelab.llm.jaccard_join import find_near_duplicates
from featurelab.llm.queries import exact_duplicates, near_duplicates, repeated_passages
from featurelab.llm.substring_dedup import remove_repeated_passages
from featurelab.operators.joins import BROADCAST_LIMIT_SETTING
from featurelab.sources.workspace import stage
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    reference_jaccard_components,
    make_random_words,
    run_corpus_sql,
    sha256,
    make_near_duplicate_corpus,
    with_edge_case_rows,
    words_of,
    reference_span_dedup,
)
from tests.support import assert_same_rows, make_df, tuples


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (exact_duplicates, sql.EXACT_DUPLICATES),
        (repeated_passages, sql.REPEATED_PASSAGES),
    ],
    ids=["exact", "substring"],
)
def test_query_matches_sql(spark, sample_dir, query, statement):
    assert_same_rows(query(spark, sample_dir), run_corpus_sql(sample_dir, statement))


@pytest.mark.parametrize(
    "find", [find_exact_duplicates, remove_repeated_passages, find_near_duplicates]
)
def test_empty_input_returns_no_rows(spark, find):
    assert find(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("hash_bytes", [16, 1])
def test_exact_dedup_handles_hash_collisions(spark, hash_bytes):
    rows, texts = with_edge_case_rows(
        ["hot text"] * 1500 + make_near_duplicate_corpus()
    )
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), doc_id == ids[0], sha256(text))
        for text, ids in groups.items()
        for doc_id in ids
    ]
    result_df = find_exact_duplicates(
        make_documents_df(spark, rows), hash_bytes=hash_bytes
    )
    assert tuples(result_df) == sorted(expected)


@pytest.mark.parametrize(
    ("window", "shard_bytes", "limit"), [(35, 20_000, "0"), (3, 2**20, "9999999")]
)
def test_repeated_passages_match_brute_force(
    spark, set_conf, window, shard_bytes, limit
):
    set_conf(BROADCAST_LIMIT_SETTING, limit)
    rows, texts = with_edge_case_rows(make_near_duplicate_corpus())
    docs_df = make_documents_df(spark, rows)
    actual = collect_by_id(
        remove_repeated_passages(docs_df, window=window, shard_bytes=shard_bytes)
    )
    assert actual.keys() == texts.keys()
    for doc_id, words in reference_span_dedup(texts, window).items():
        row, removed = actual[doc_id], [
            pos for pos, (_, is_kept) in enumerate(words) if not is_kept
        ]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert [
            span["start"] + i for span in row["removed"] for i in range(span["length"])
        ] == removed
        assert words_of(row["kept_text"]) == [
            word for word, is_kept in words if is_kept
        ]
        assert removed or row["kept_text"] == (texts[doc_id] or "")


def test_automata_match_whole_words_within_one_document(monkeypatch):
    monkeypatch.setattr(phrase_automata, "_WORDS_PER_AUTOMATON", 2)
    monkeypatch.setattr(phrase_automata, "_WORDS_PER_SCAN", 3)
    words = pa.array("xa b a b c a b b c".split(), pa.large_string())
    phrases = pa.array(["a b", "b\nc"])
    covered = phrase_automata.mark_covered_words(words, np.array([0, 6, 6, 9]), phrases)
    assert np.flatnonzero(covered).tolist() == [2, 3, 4, 7, 8]


def test_near_duplicates_match_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(tuples(load(spark, sample_dir, "documents").select("doc_id", "text")))
    expected = [
        (doc_id, *stats[:2])
        for doc_id, stats in reference_jaccard_components(texts).items()
    ]
    assert tuples(near_duplicates(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    ("width", "percent", "count_links", "group_size"),
    [(5, 80, False, 4), (5, 80, True, 16), (2, 50, True, 512)],
)
def test_finds_all_near_duplicates_across_groups(
    spark, monkeypatch, width, percent, count_links, group_size
):
    monkeypatch.setattr(token_groups, "_VISITORS_PER_TASK", 20)
    # With 5-word shingles, one pair is exactly at the 0.8 threshold (8/10) and one just below (7/9).
    words_a, words_b = (make_random_words(random.Random(seed), 14) for seed in (8, 9))
    borderline = [
        " ".join(words) for words in (words_a[:12], words_a, words_b[:11], words_b[:13])
    ]
    rows, texts = with_edge_case_rows(
        [*borderline, *make_near_duplicate_corpus(seed=group_size)]
    )
    options = {
        "threshold": percent / 100,
        "count_links": count_links,
        "group_size": group_size,
    }
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), shingle_words=width, **options
    )
    expected = reference_jaccard_components(texts, width, percent)
    assert tuples(result_df) == [
        (doc_id, *stats[: 2 + count_links]) for doc_id, stats in expected.items()
    ]


def test_connected_components_handles_long_chains_across_batches(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rng = random.Random(0)
    nodes = rng.sample(range(-500, 500), 120)
    chains = [nodes[:100], nodes[100:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [(900, 900)]
    rng.shuffle(edges)
    result_df = connected_components(
        make_df(spark, "node long, root long", edges), stage
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert tuples(result_df) == sorted(expected)


def test_star_contraction_is_deterministic_on_task_retry(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    edges = [(node, root) for node in range(20, 24) for root in range(10)]
    first, retried = (
        tuples(contract_to_stars(make_df(spark, "node long, root long", fetched_rows)))
        for fetched_rows in (edges, edges[::-1])
    )
    assert first == retried


def test_within_group_edges_are_deterministic_on_task_retry(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    chain = [
        (doc_id, 1, [*range(4), *range(10 + doc_id, 30 + doc_id)])
        for doc_id in range(20)
    ]

    def find_edges(fetched_rows):
        token_sets_df = make_df(
            spark, "doc_id long, copies long, tokens array<long>", fetched_rows
        )
        groups = token_groups.TokenGroups.build(
            token_sets_df, Fraction(4, 5), 512, stage
        )
        # Broadcast the group probes so the token sets stay in fetch order.
        broadcast_groups = replace(groups, store=lambda df: stage(df).hint("broadcast"))
        return tuples(broadcast_groups.open(groups.own_visits()))

    assert find_edges(chain) == find_edges(random.Random(0).sample(chain, len(chain)))
