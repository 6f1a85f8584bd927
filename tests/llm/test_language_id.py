import numpy as np
import pytest

from featurelab.llm.byte_cnn import ByteCnn
from featurelab.llm.corpus import load
from featurelab.llm.language_id import identify_languages, train_language_model
from featurelab.llm.queries import document_languages
from tests.llm.support import collect_by_id, make_documents_df
from tests.support import make_df, collect_records, tuples

# Two synthetic test languages.
VOWELS = "aia oue eio uao "
GREEK = "λμν ξπρ στφ "
LABELLED_SCHEMA = "text string, lang string, count string, draw string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (text * n, lang)
        for n in range(1, 30)
        for text, lang in ((VOWELS, "v"), (GREEK, "g"))
    ]
    return make_df(
        spark, LABELLED_SCHEMA, [*rows, (None, "v"), ("123", "digits"), (GREEK, None)]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn(
        *(rng.normal(size=shape) for shape in [(256, 3), (9, 5), 5, (5, 2), 2])
    )
    windows = rng.integers(1, 9, (6, 12))
    labels = np.array([0, 1] * 3)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for param, gradient in zip(
        network.parameters(), network.gradients(windows, labels)
    ):
        step = 1e-7 * rng.normal(size=param.shape)
        base_loss = compute_loss()
        param += step
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        param -= step


def test_held_out_accuracy(spark, medium_dir):
    expected = collect_by_id(load(spark, medium_dir, "documents"))
    actual = collect_by_id(document_languages(spark, medium_dir))
    held_out_ids = [doc_id for doc_id, row in actual.items() if row["held_out"]]
    is_correct = [
        actual[doc_id]["lang_pred"] == expected[doc_id]["lang"]
        for doc_id in held_out_ids
    ]
    assert actual.keys() == expected.keys() and all(
        0 <= row["score"] <= 1 for row in actual.values()
    )
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.97


def test_scores_full_text_and_handles_edge_case_rows(spark, labelled):
    model = train_language_model(labelled, steps=100)
    long_text = VOWELS * 5000 + GREEK * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !? ١٢"),
        (4, GREEK),
        (4, GREEK),
        (5, long_text),
        (None, VOWELS),
    ]
    actual = tuples(identify_languages(make_documents_df(spark, rows), model))
    assert model.languages == ("g", "v")
    assert [row[1] for row in actual] == ["v", "und", "und", "und", "g", "g", "g"]
    assert [row[2] for row in actual[1:4]] == [0, 0, 0] and 0.7 < actual[-1][2] < 0.9
    assert (
        collect_records(identify_languages(make_documents_df(spark, []), model)) == []
    )


def test_training_is_independent_of_partitioning(labelled):
    model, repartitioned_model = (
        train_language_model(df, max_documents=20, steps=20)
        for df in (labelled, labelled.repartition(5))
    )
    assert np.array_equal(model.network.filters, repartitioned_model.network.filters)


def test_predicts_undetermined_without_training_labels(spark):
    model = train_language_model(make_df(spark, LABELLED_SCHEMA, []))
    assert tuples(
        identify_languages(make_documents_df(spark, [(1, VOWELS)]), model)
    ) == [(1, "und", 0.0)]
