"""BPE encoding with chunk-level deduplication across documents, and BPE decoding.

Content-defined chunking with a rolling hash splits a shared passage into the same chunks
regardless of its offset. Duplicate chunks are encoded once, and their token ids are joined back to
every document that contains them. A chunk boundary may fall inside a token, so the text around
each boundary is re-encoded over an expanding window until both ends match the chunks' token ids
exactly.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    from_list_array,
    lengths_to_offsets,
    expand_ranges,
    offsets_to_row_indices,
    to_list_array,
)
from featurelab.llm.corpus import (
    Columns,
    deduplicate_documents,
    join_with_bitmap_filter,
    map_text_batches,
)
from featurelab.llm.texts import Spans, TextBatch
from featurelab.llm.tokenizing import TokenizerCodec, BroadcastTokenizer
from featurelab.operators.joins import Lookup, join_lookups
from featurelab.sources.workspace import scratch_tables, stage

_HASH_WINDOW_BYTES = 8


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = 512,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each document into `doc_id` and `ids`, identical to encoding its full text at once.

    No special tokens are added. `chunk_bytes` is the average chunk size and affects only
    performance. `with_decoded` also decodes the ids into a `decoded` column in the same pass.

    Null text is treated as empty and yields no tokens. Rows with a null id are dropped, and
    duplicate ids keep the lexicographically smallest text. Empty input returns no rows. Texts are
    never truncated, and other columns are ignored.
    """
    docs = deduplicate_documents(docs, id_col, text_col)
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    shared_chunks = _encode_shared_chunks(docs, tokenizer, chunk_bytes)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        codec = tokenizer.codec()
        texts = TextBatch(batch["text"])
        chunks = split_into_chunks(texts, chunk_bytes)
        cached = batch["reused"].flatten()
        row_indices = np.asarray(pc.list_parent_indices(batch["reused"]))
        cached_indices = chunks.offsets[row_indices] + np.asarray(cached.field("chunk"))
        new_indices = np.setdiff1d(np.arange(len(chunks.starts)), cached_indices)
        new_ids = to_list_array(
            *codec.encode(
                texts.slices(chunks.starts[new_indices], chunks.ends[new_indices])
            )
        )
        combined_ids = pa.concat_arrays(
            [cached.field("ids").cast(new_ids.type), new_ids]
        )
        ordered_ids = from_list_array(
            combined_ids.take(np.argsort(np.concatenate([cached_indices, new_indices])))
        )
        ids, offsets = repair_chunk_boundaries(codec, texts, chunks, ordered_ids)
        decoded = [codec.decode(ids, offsets)] if with_decoded else []
        return [batch["doc_id"], to_list_array(ids, offsets), *decoded]

    output_schema = "doc_id long, ids array<int>" + ", decoded string" * with_decoded
    return map_text_batches(
        join_with_bitmap_filter(docs, shared_chunks, "left"),
        encode_batch,
        output_schema,
    )


def decode_ids(
    df: DataFrame,
    tokenizer_path: str,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add or replace `output_col` with each row's decoded text, including special tokens.

    A null or empty list decodes to an empty string. Null or unknown token ids are skipped.
    """
    tokenizer = BroadcastTokenizer(df.sparkSession, tokenizer_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.codec().decode(*from_list_array(ids)).cast(pa.string())

    return df.withColumn(output_col, decode(F.array_compact(ids_col)))


def split_into_chunks(texts: TextBatch, chunk_bytes: int) -> Spans:
    """Split at character boundaries where the previous eight bytes hash below a threshold."""
    hashes = texts.octets()[:-_HASH_WINDOW_BYTES] * GOLDEN_RATIO_64
    splits = (
        np.flatnonzero(hashes[:-1] <= np.uint64((2**64 - 1) // chunk_bytes))
        + _HASH_WINDOW_BYTES
    )
    text_starts = texts.offsets[
        np.searchsorted(texts.offsets, splits, side="right") - 1
    ]
    is_valid = (splits - text_starts >= _HASH_WINDOW_BYTES) & (
        texts.data[splits] & 0xC0 != 0x80
    )
    splits = splits[is_valid]
    text_starts = text_starts[is_valid]
    # Enforce a minimum chunk size so a short repeating pattern is not split at every repetition.
    gaps = np.minimum(np.diff(splits, prepend=0), splits - text_starts)
    boundaries = np.union1d(splits[gaps >= chunk_bytes // 8], texts.offsets)
    return Spans(
        boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, texts.offsets)
    )


def repair_chunk_boundaries(
    codec: TokenizerCodec, texts: TextBatch, chunks: Spans, encoded: RaggedArray
) -> RaggedArray:
    """Merge independently encoded chunks into the token ids of the full texts.

    A window of whole words around each internal chunk boundary is re-encoded. The window is valid
    if its overlap with each chunk, encoded separately, exactly matches that chunk's suffix or
    prefix, and encoding the full window preserves the first and last tokens. Invalid windows
    double their radius, and windows that touch or overlap are merged. In the worst case a window
    covers the full text, which is always valid.
    """
    ids, offsets = encoded
    is_internal = ~np.isin(chunks.starts, texts.offsets)
    boundaries = np.flatnonzero(is_internal)
    row_indices = offsets_to_row_indices(chunks.offsets)[is_internal]
    is_space = texts.is_space()
    word_ends = np.concatenate(
        [[0], np.flatnonzero(is_space[1:] > is_space[:-1]) + 1, [len(is_space)]]
    )
    centers = np.searchsorted(word_ends, chunks.starts[boundaries])
    radius = np.full(len(boundaries), 2)
    while True:
        lower = np.maximum(
            word_ends.take(centers - radius, mode="clip"), texts.offsets[row_indices]
        )
        upper = np.minimum(
            word_ends.take(centers + radius - 1, mode="clip"),
            texts.offsets[row_indices + 1],
        )
        lower = np.minimum.accumulate(lower[::-1])[::-1]
        upper = np.maximum.accumulate(upper)
        is_first = np.ones(len(boundaries), bool)
        is_first[1:] = (lower[1:] > upper[:-1]) | (row_indices[1:] != row_indices[:-1])
        is_last = np.roll(is_first, -1)
        window_starts = lower[is_first]
        window_ends = upper[is_last]
        first = boundaries[is_first]
        last = boundaries[is_last]
        window_ids, window_offsets = codec.encode(
            texts.slices(window_starts, window_ends)
        )
        suffixes = codec.encode(texts.slices(window_starts, chunks.starts[first]))
        prefixes = codec.encode(texts.slices(chunks.starts[last], window_ends))
        splice_starts = offsets[first] - np.diff(suffixes[1])
        splice_ends = offsets[last] + np.diff(prefixes[1])
        padded_ids = np.append(ids, -1)
        padded_window_ids = np.append(window_ids, -1)
        left_valid = (splice_starts >= offsets[first - 1]) & _matches_at_positions(
            padded_ids, splice_starts, suffixes
        )
        left_valid &= (
            padded_ids.take(splice_starts, mode="clip")
            == padded_window_ids[window_offsets[:-1]]
        )
        right_valid = (splice_ends <= offsets[last + 1]) & _matches_at_positions(
            padded_ids, offsets[last], prefixes
        )
        right_valid &= (
            padded_ids.take(splice_ends - 1, mode="clip")
            == padded_window_ids[window_offsets[1:] - 1]
        )
        is_valid = (left_valid | np.isin(window_starts, texts.offsets)) & (
            right_valid | np.isin(window_ends, texts.offsets)
        )
        if is_valid.all():
            break
        radius[~is_valid[np.cumsum(is_first) - 1]] *= 2

    unchanged_starts = np.append(0, splice_ends)
    unchanged_ends = np.append(splice_starts, len(ids))
    starts = np.column_stack([unchanged_starts, len(ids) + window_offsets]).ravel()
    lengths = np.column_stack(
        [unchanged_ends - unchanged_starts, np.append(np.diff(window_offsets), 0)]
    ).ravel()
    token_counts = np.diff(offsets[chunks.offsets])
    np.add.at(
        token_counts,
        row_indices[is_first],
        np.diff(window_offsets) - (splice_ends - splice_starts),
    )
    return np.concatenate([ids, window_ids])[
        expand_ranges(starts, lengths)
    ], lengths_to_offsets(token_counts)


def _matches_at_positions(
    ids: np.ndarray, positions: np.ndarray, expected: RaggedArray
) -> np.ndarray:
    """Check whether each row of `expected` occurs in `ids` at the corresponding position."""
    values, offsets = expected
    mismatches = (
        ids.take(expand_ranges(positions, np.diff(offsets)), mode="clip") != values
    )
    return np.diff(lengths_to_offsets(mismatches)[offsets]) == 0


def _encode_shared_chunks(
    docs: DataFrame, tokenizer: BroadcastTokenizer, chunk_bytes: int
) -> DataFrame:
    """Encode each duplicate chunk once and return the documents that contain such chunks.

    The `reused` column lists each chunk's index within the document and its token ids.
    """

    def hash_chunks(batch: pa.RecordBatch) -> Columns:
        texts = TextBatch(batch["text"])
        starts, ends, offsets = split_into_chunks(texts, chunk_bytes)
        data = memoryview(texts.data)
        row_indices = offsets_to_row_indices(offsets)
        spans = zip(starts.tolist(), ends.tolist())
        digests = [xxhash.xxh3_128_digest(data[start:end]) for start, end in spans]
        positions = [
            np.arange(len(row_indices)) - offsets[row_indices],
            starts - texts.offsets[row_indices],
        ]
        return [batch["doc_id"].take(row_indices), *positions, ends - starts, digests]

    def encode_chunks(batch: pa.RecordBatch) -> Columns:
        texts = TextBatch(batch["text"])
        assigned_chunks = batch["owned"].flatten()
        row_indices = np.asarray(pc.list_parent_indices(batch["owned"]))
        starts = texts.offsets[row_indices] + np.asarray(assigned_chunks.field("start"))
        content = texts.slices(
            starts, starts + np.asarray(assigned_chunks.field("length"))
        )
        return [
            assigned_chunks.field("digest"),
            to_list_array(*tokenizer.codec().encode(content)),
        ]

    with scratch_tables(docs.sparkSession) as materialize:
        chunk_schema = "doc_id long, chunk int, start int, length int, digest binary"
        chunks = materialize(map_text_batches(docs, hash_chunks, chunk_schema))
        first_occurrence = F.min(F.struct("doc_id", "start", "length")).alias("first")
        duplicates = (
            chunks.groupBy("digest")
            .agg(first_occurrence, F.count("*").alias("n"))
            .filter("n > 1")
        )
        spans = F.sort_array(
            F.collect_list(F.struct("first.start", "first.length", "digest"))
        )
        assignments = materialize(
            duplicates.groupBy("first.doc_id").agg(spans.alias("owned"))
        )
        encoded = materialize(
            map_text_batches(
                join_with_bitmap_filter(docs, assignments),
                encode_chunks,
                "digest binary, ids array<int>",
            )
        )
        occurrences = chunks.select("doc_id", "chunk", "digest")
        matched = join_lookups(
            occurrences, Lookup(encoded, ["digest"], is_small=False)
        ).dropna()
        reused = F.collect_list(F.struct("chunk", "ids")).alias("reused")
        return stage(matched.groupBy("doc_id").agg(reused))
