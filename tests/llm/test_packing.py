import random
import struct
import zlib
from collections import defaultdict

import pytest

from featurelab.llm.packing import assemble_sequences, split_into_pieces, pack_best_fit
from featurelab.llm.queries import BYTE_TOKENIZER, packed_sequences
from featurelab.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    with_edge_case_rows,
)
from tests.support import make_df, collect_records


def count_valid_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        if best_fit < capacity:
            free_space.remove(best_fit)
        free_space.append(best_fit - length)
    return len(free_space)


def test_documents_round_trip_through_packed_sequences(spark):
    rows, texts = with_edge_case_rows(
        [*EDGE_CASE_TEXTS, *(" a" * n for n in (62, 63, 64, 127, 20_000))]
    )
    pieces_df = split_into_pieces(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        capacity=64,
    )
    packed_df = pack_best_fit(pieces_df, capacity=64)
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_records(assemble_sequences(packed_df))
    }
    restored = defaultdict(list)
    for piece in sorted(collect_records(packed_df), key=lambda piece: piece["piece"]):
        ids = sequences[piece["sequence_id"]][piece["offset"] :][: piece["length"]]
        assert piece["start"] == len(restored[piece["doc_id"]])
        assert piece["piece"] == 0 or piece["length"] == 64
        assert piece["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        restored[piece["doc_id"]] += ids
    assert restored == {
        doc_id: [*reference_token_ids(BYTE_TOKENIZER, text), 0]
        for doc_id, text in texts.items()
    }
    assert count_valid_sequences(collect_records(packed_df), 64) == len(sequences)


@pytest.mark.parametrize(("lane_rows", "excess"), [(10**6, 1.0), (400, 1.01)])
def test_sequence_count_is_within_tolerance_of_sequential_best_fit(
    spark, lane_rows, excess
):
    rng = random.Random(0)
    lengths = [min(int(rng.lognormvariate(6, 1)) + 1, 2048) for _ in range(2400)] + [
        333
    ] * 1200
    pieces_df = make_df(spark, "length int", [(length,) for length in lengths])
    packed = collect_records(pack_best_fit(pieces_df, lane_rows=lane_rows))
    assert sorted(piece["length"] for piece in packed) == sorted(lengths)
    assert count_valid_sequences(packed, 2048) <= excess * sequential_best_fit(
        lengths, 2048
    )


def test_invalid_lengths_get_null_offsets_and_extra_columns_are_preserved(spark):
    rows = [(length, "mine", "old", "too", 7) for length in (None, 0, 5, 2, 2)]
    pieces_df = make_df(
        spark, "length int, item string, offset string, row string, `a.b` int", rows
    )
    packed = collect_records(pack_best_fit(pieces_df, capacity=4))
    placements = {(piece["length"], piece["offset"]) for piece in packed}
    assert placements == {(None, None), (0, None), (5, None), (2, 0), (2, 2)}
    assert {(piece["item"], piece["row"], piece["a.b"]) for piece in packed} == {
        ("mine", "too", 7)
    }


def test_empty_input_returns_no_rows(spark):
    pieces_df = split_into_pieces(
        make_documents_df(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    assert pack_best_fit(pieces_df).collect() == []


def test_query_sequence_count_is_near_lower_bound(spark, medium_dir):
    pieces = collect_records(packed_sequences(spark, medium_dir))
    n_tokens = sum(piece["length"] for piece in pieces)
    assert count_valid_sequences(pieces, 2048) <= 1.01 * n_tokens / 2048
