import random
from collections import Counter
from unittest.mock import Mock

import pytest

from featurelab.llm.__main__ import main
from featurelab.llm.corpus import load
from featurelab.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from featurelab.llm.token_counts import TokenLedger
from featurelab.llm.tokenizing import resolve_tokenizer_path
from featurelab.sources import files
from tests.llm.support import EDGE_CASE_TEXTS, reference_token_ids
from tests.support import make_df, tuples

DOCS_SCHEMA = "doc_id long, text string, source string, lang string, n_tokens string, deleted string"


def totals(ledger):
    return {
        (source, lang, version.partition("@")[0] + ".json"): (n_docs, n_tokens)
        for source, lang, version, n_docs, n_tokens in tuples(ledger.totals())
    }


def reference_token_counts(active_docs):
    n_docs, n_tokens = Counter(), Counter()
    for (_, tokenizer), (text, source, lang) in active_docs.items():
        n_docs[source, lang, tokenizer] += 1
        n_tokens[source, lang, tokenizer] += len(reference_token_ids(tokenizer, text))
    return {key: (n_docs[key], n_tokens[key]) for key in n_docs}


def test_incremental_totals_match_full_recount_after_each_batch(spark, tmp_path):
    rng, active_docs = random.Random(0), {}
    ledger = TokenLedger(spark, str(tmp_path / "ledger"), max_pending=2)
    texts = [*EDGE_CASE_TEXTS, "very long " * 20_000]
    for batch, tokenizer in enumerate(
        [BYTE_TOKENIZER, WORD_TOKENIZER] + [BYTE_TOKENIZER] * 3
    ):
        deleted_ids = rng.sample(range(45), 6)
        upserts = [
            (
                doc_id,
                rng.choice(texts),
                rng.choice(["web", "web", None]),
                rng.choice(["en", None]),
            )
            for doc_id in rng.sample(range(40), 25)
        ]
        deletes_df = make_df(
            spark,
            "doc_id long",
            [(doc_id,) for doc_id in [*deleted_ids, deleted_ids[0], None]],
        )
        upserts_df = make_df(
            spark, DOCS_SCHEMA, [*upserts, upserts[0], (None, "no id", "web", "en")]
        )
        assert ledger.commit(
            f"batch-{batch}", resolve_tokenizer_path(tokenizer), upserts_df, deletes_df
        )
        assert not ledger.commit(
            "batch-0", resolve_tokenizer_path(tokenizer), upserts_df, deletes_df
        )
        active_docs = {
            key: value
            for key, value in active_docs.items()
            if key[0] not in deleted_ids
        }
        active_docs |= {(doc_id, tokenizer): fields for doc_id, *fields in upserts}
        assert totals(ledger) == reference_token_counts(active_docs)
    ledger.commit("purge", deletes=spark.range(40).toDF("doc_id"))
    assert totals(ledger) == {}


def test_failed_commit_is_applied_exactly_once_on_retry(spark, tmp_path, monkeypatch):
    ledger = TokenLedger(spark, str(tmp_path / "ledger"))
    tokenizer = resolve_tokenizer_path(BYTE_TOKENIZER)
    upserts_df = make_df(spark, DOCS_SCHEMA, [(1, "two words", "web", "en")])
    assert ledger.commit("empty", tokenizer, make_df(spark, DOCS_SCHEMA, []))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_json", Mock(side_effect=OSError("power cut")))
        ledger.commit("first", tokenizer, upserts_df)
    assert totals(ledger) == {}
    assert ledger.commit("first", tokenizer, upserts_df)
    assert totals(ledger) == {("web", "en", BYTE_TOKENIZER): (1, 2)}


def test_cli_writes_token_totals_for_data_directory(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("featurelab.llm.__main__.build_session", lambda: spark)
    argv = ["token_totals", "--data", sample_dir, "--output", str(tmp_path / "totals")]
    main(argv)
    texts = tuples(load(spark, sample_dir, "documents").select("text"))
    expected = (
        len(texts),
        sum(len(reference_token_ids(BYTE_TOKENIZER, text)) for (text,) in texts),
    )
    assert tuples(spark.read.parquet(argv[-1]).groupBy().sum()) == [expected]
    with pytest.raises(SystemExit):
        main(argv)
