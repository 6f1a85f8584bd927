import json
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featurelab.llm.arrays import to_list_array
from featurelab.llm.chunked_bpe import (
    split_into_chunks,
    decode_ids,
    encode_documents,
    repair_chunk_boundaries,
)
from featurelab.llm.corpus import load
from featurelab.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from featurelab.llm.texts import TextBatch
from featurelab.llm.tokenizing import TokenizerCodec, resolve_tokenizer_path
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    reference_token_ids,
    library_tokenizer,
    make_random_words,
    sha256,
    make_near_duplicate_corpus,
    with_edge_case_rows,
)
from tests.support import make_df, tuples

TOKENIZERS = [BYTE_TOKENIZER, WORD_TOKENIZER]
FRAGMENTS = [*"ab s'.,1!\n\té́  \u0085汉🙂Σ", "the", "  ", "'ll", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join), max_size=5
)


@cache
def codec_of(name):
    return TokenizerCodec(Path(resolve_tokenizer_path(name)).read_text())


def encode_in_chunks(codec, column, chunk_bytes):
    batch = TextBatch(pa.array(column, pa.string()))
    chunks = split_into_chunks(batch, chunk_bytes)
    encoded_chunks = codec.encode(batch.slices(chunks.starts, chunks.ends))
    return to_list_array(
        *repair_chunk_boundaries(codec, batch, chunks, encoded_chunks)
    ).to_pylist()


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, database=None, max_examples=300)
@given(column=TEXTS, chunk_bytes=st.sampled_from([2, 8, 24]))
def test_chunked_encoding_matches_reference_tokenizer(name, column, chunk_bytes):
    expected = [reference_token_ids(name, text) for text in column]
    assert (
        to_list_array(*codec_of(name).encode(pa.array(column, pa.string()))).to_pylist()
        == expected
    )
    assert encode_in_chunks(codec_of(name), column, chunk_bytes) == expected


@pytest.mark.parametrize("change", [{"add_prefix_space": True}, {"use_regex": False}])
def test_repairs_chunk_boundaries_when_per_word_encoding_is_unsupported(change):
    config = json.loads(Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"] |= change
    codec = TokenizerCodec(json.dumps(config))
    rng = random.Random(0)
    column = ["".join(rng.choices(FRAGMENTS[:-1], k=400)) for _ in range(40)]
    expected = to_list_array(*codec.encode(pa.array(column)))
    assert encode_in_chunks(codec, column, 48) == expected.to_pylist()


def test_chunk_boundaries_are_content_defined():
    passage = " ".join(make_random_words(random.Random(0), 3000))
    batch = TextBatch(pa.array([passage, f"Another beginning. {passage} And an end."]))
    starts, ends, (_, n_first, _) = split_into_chunks(batch, 256)
    chunks = batch.slices(starts, ends).to_pylist()
    assert n_first > 30 and len(set(chunks[:n_first]) - set(chunks[n_first:])) <= 3


@pytest.mark.parametrize("name", TOKENIZERS)
def test_document_round_trip_matches_reference_tokenizer(spark, name):
    rows, texts = with_edge_case_rows(make_near_duplicate_corpus())
    encoded_df = encode_documents(
        make_documents_df(spark, rows), resolve_tokenizer_path(name), chunk_bytes=64
    )
    actual = collect_by_id(decode_ids(encoded_df, resolve_tokenizer_path(name)))
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert actual[doc_id]["ids"] == reference_token_ids(name, text)
        assert actual[doc_id]["decoded"] == library_tokenizer(name).decode(
            actual[doc_id]["ids"], False
        )
        assert name != BYTE_TOKENIZER or actual[doc_id]["decoded"] == (text or "")


def test_handles_empty_input_and_invalid_token_ids(spark):
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    assert encode_documents(make_documents_df(spark, []), path).collect() == []
    ids_df = make_df(
        spark, "ids array<int>", [(None,), ([],), ([-1, 0, None, 10**6, 2],)]
    )
    assert tuples(decode_ids(ids_df, path).select("decoded")) == [
        ("",),
        ("",),
        ("! #",),
    ]


def test_query_digests_match_reference(spark, sample_dir):
    expected = []
    for doc_id, text in tuples(
        load(spark, sample_dir, "documents").select("doc_id", "text")
    ):
        ids = reference_token_ids(WORD_TOKENIZER, text)
        decoded = library_tokenizer(WORD_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert tuples(bpe_round_trip(spark, sample_dir)) == expected
