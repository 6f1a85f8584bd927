import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from featurelab.llm.corpus import load
from featurelab.llm.levenshtein import LexiconTrie, allowed_edits
from featurelab.llm.queries import document_toxicity
from featurelab.llm.toxic_lexicon import Lexicon, learn_lexicon
from featurelab.llm.toxicity import calibrate, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    make_random_words,
)
from tests.support import make_df, collect_records

LABELLED_SCHEMA = "text string, toxic int, clean string, family string"
LEXICON = Lexicon.of(["idiot", "worthless", "scum"], harmless=["idiom"])

# Synthetic comments with mild insults and misspellings, labelled 1 if abusive.
LABELLED_COMMENTS = {
    "You are an IDIOT!": 1,
    "what an idi0t": 1,
    "such a wrthles idea": 1,
    "fine words " * 50_000 + "idiot": 1,
    '"Go away," he muttered, idiot that he is, "now".': 1,
    'The sign read "idiot" in red.': 0,
    "She said “you worthless idiot” and left.": 0,
    "They called him an idiot.": 0,
    "An idiom about a scam.": 0,
}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.text("abé", min_size=1, max_size=11), unique=True, max_size=12),
    st.lists(st.text("abéx", max_size=13), max_size=12),
)
def test_nearest_term_matches_brute_force(terms, words):
    words = words + [
        typo for term in terms for typo in (f"{term[1:]}a", f"{term[:3]}x{term[4:]}")
    ]
    expected = []
    for word in words:
        distances = [
            (edit_distance(word, term), index) for index, term in enumerate(terms)
        ]
        candidates = [
            pair for pair in distances if pair[0] <= allowed_edits(len(terms[pair[1]]))
        ]
        expected.append(min(candidates, default=(-1, -1))[::-1])
    assert (
        list(zip(*LexiconTrie(terms).nearest(pa.array(words, pa.string())))) == expected
    )


def test_flags_misspelled_abuse_but_not_quotations(spark):
    actual = collect_by_id(
        score_toxicity(make_documents_df(spark, enumerate(LABELLED_COMMENTS)), LEXICON)
    )
    assert [
        actual[doc_id]["predicted"] for doc_id in range(len(LABELLED_COMMENTS))
    ] == list(LABELLED_COMMENTS.values())
    [hit] = actual[1]["hits"]
    assert (hit["position"], hit["word"], hit["term"], hit["distance"]) == (
        2,
        "idi0t",
        "idiot",
        1,
    )


def test_edge_case_rows_score_zero(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "no id")]
    actual = collect_records(score_toxicity(make_documents_df(spark, rows), LEXICON))
    assert [(row["score"], row["hits"]) for row in actual] == [(0, [])] * len(rows)
    assert collect_records(score_toxicity(make_documents_df(spark, []), LEXICON)) == []


def test_lexicon_learning_is_robust_to_near_duplicate_toxic_texts(spark):
    rng = random.Random(0)
    base_words = [f"bystander{letter}" for letter in "abcdefgh"] + make_random_words(
        rng, 200
    )
    rows = [
        (make_random_words(rng, 30, 300) + ["idiom"] * (n < 5), 0) for n in range(200)
    ]
    rows += [
        (
            [
                *make_random_words(rng, 15, 300),
                "Idiot!",
                *make_random_words(rng, 15, 300),
            ],
            1,
        )
        for _ in range(20)
    ]
    rows += [
        (base_words[:9] + apply_random_edits(rng, base_words[9:], 1), 1)
        for _ in range(40)
    ]
    rows = [(" ".join(words), label) for words, label in rows] + [
        (None, 1),
        ("idiot", None),
    ]
    lexicon = learn_lexicon(make_df(spark, LABELLED_SCHEMA, rows))
    assert (lexicon.terms, lexicon.harmless) == (["idiot"], ["idiom"])


def test_calibration_learns_whether_single_term_is_toxic(spark):
    docs_df = make_documents_df(spark, enumerate([None, "scum", "idiot scum"]))
    training_rows = [
        ("pond scum", 0),
        ("idiot scum", 1),
        (None, 0),
        ("scum", None),
    ] * 20
    for rows, expected in (([], [0, 1, 1]), (training_rows, [0, 0, 1])):
        calibration = calibrate(make_df(spark, LABELLED_SCHEMA, rows), LEXICON)
        actual = collect_by_id(
            score_toxicity(docs_df, LEXICON, calibration=calibration)
        )
        assert [actual[doc_id]["predicted"] for doc_id in range(3)] == expected
        assert 0 <= actual[0]["score"] < actual[1]["score"] < actual[2]["score"] <= 1


def test_lexicon_learns_no_terms_without_both_classes(spark):
    for rows in ([], [("idiot", 1)]):
        lexicon = learn_lexicon(make_df(spark, LABELLED_SCHEMA, rows))
        assert (
            collect_records(
                score_toxicity(make_documents_df(spark, [(1, "idiot")]), lexicon)
            )[0]["score"]
            == 0
        )


def test_held_out_precision_and_recall(spark, medium_dir):
    actual = collect_by_id(document_toxicity(spark, medium_dir))
    labels = collect_by_id(load(spark, medium_dir, "labels"))
    held_out_ids = [doc_id for doc_id in labels if actual[doc_id]["held_out"]]
    toxic_ids = {doc_id for doc_id in held_out_ids if labels[doc_id]["toxic"]}
    flagged_ids = {doc_id for doc_id in held_out_ids if actual[doc_id]["predicted"]}
    assert len(toxic_ids & flagged_ids) >= max(
        0.9 * len(flagged_ids), 0.75 * len(toxic_ids), 10
    )
