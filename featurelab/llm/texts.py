"""Text batches stored as a single byte array for vectorized word splitting and hashing."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featurelab.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    from_list_array,
    lengths_to_offsets,
    expand_ranges,
    mix64,
    to_list_array,
)


class Spans(NamedTuple):
    """Byte ranges in a `TextBatch`. The spans of text `i` are at `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBatch:
    """UTF-8 texts concatenated in `data` and delimited by `offsets`. Nulls are treated as empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        self.offsets = lengths_to_offsets(np.asarray(pc.binary_length(column)))
        self._padded = np.zeros(self.offsets[-1] + 8, np.uint8)
        self.data = self._padded[:-8]
        if len(self.data):
            _, offsets_buffer, data_buffer = column.buffers()
            start_offset = np.frombuffer(
                offsets_buffer, np.int64, 1, 8 * column.offset
            )[0]
            self.data[:] = np.frombuffer(
                data_buffer, np.uint8, len(self.data), start_offset
            )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def octets(self) -> np.ndarray:
        """Return a view of the eight bytes starting at each position as a little-endian uint64."""
        return np.ndarray(len(self.data) + 1, "<u8", self._padded, strides=(1,))

    def is_space(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes (space, tab, LF, VT, FF and CR)."""
        return (self.data == 32) | (self.data - np.uint8(9) < 5)

    def words(self) -> Spans:
        """Return the spans of whitespace-delimited words."""
        return self.runs(~self.is_space())

    def bare_words(self) -> Spans:
        """Return the alphanumeric spans, treating most non-ASCII characters as letters."""
        data = self.data
        is_alnum = (
            ((data | 32) - np.uint8(97) < 26)
            | (data - np.uint8(48) < 10)
            | (data > 127)
        )
        # Exclude Latin-1 symbols (C2 xx in UTF-8) and general punctuation (E2 80 xx).
        symbol_starts = np.flatnonzero(data == 0xC2)
        e2_starts = np.flatnonzero(data == 0xE2)
        punct_starts = e2_starts[self._padded[e2_starts + 1] == 0x80]
        is_alnum[
            np.concatenate(
                [
                    symbol_starts,
                    symbol_starts + 1,
                    punct_starts,
                    punct_starts + 1,
                    punct_starts + 2,
                ]
            )
        ] = False
        return self.runs(is_alnum)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by `mask`, split at text boundaries."""
        padded_mask = np.concatenate([[False], mask, [False]])
        before, after = padded_mask[:-1], padded_mask[1:]
        is_start, is_end = after > before, before > after
        is_start[self.offsets], is_end[self.offsets] = (
            after[self.offsets],
            before[self.offsets],
        )
        starts = np.flatnonzero(is_start)
        return Spans(
            starts, np.flatnonzero(is_end), np.searchsorted(starts, self.offsets)
        )

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.LargeStringArray:
        """Return the substring for each byte range."""
        if np.any(starts[1:] < ends[:-1]):
            return to_string_array(
                self.data[expand_ranges(starts, ends - starts)],
                lengths_to_offsets(ends - starts),
            )
        bounds = np.append(np.column_stack([starts, ends]), len(self.data))
        return to_string_array(self.data, bounds).take(np.arange(0, 2 * len(starts), 2))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each byte range."""
        lengths = ends - starts
        hashes = self._block_hashes(starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        if len(long_spans):
            n_blocks = (lengths[long_spans] - 1) // 8
            block_starts = np.repeat(starts[long_spans], n_blocks) + 8 * expand_ranges(
                np.ones_like(long_spans), n_blocks
            )
            block_hashes = self._block_hashes(
                block_starts, np.repeat(ends[long_spans], n_blocks) - block_starts
            )
            hashes[long_spans] += np.add.reduceat(
                block_hashes, lengths_to_offsets(n_blocks)[:-1]
            )
        return hashes

    def _block_hashes(
        self, block_starts: np.ndarray, bytes_left: np.ndarray
    ) -> np.ndarray:
        masks = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
        blocks = self.octets()[block_starts] & masks[np.minimum(bytes_left, 8)]
        return mix64(blocks + bytes_left.astype(np.uint64) * GOLDEN_RATIO_64)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a zero-copy Arrow string array from UTF-8 bytes delimited by `offsets`."""
    offsets_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def join_words(words: pa.LargeStringArray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Join each row's words with a single space."""
    rows = pa.LargeListArray.from_arrays(offsets, words)
    return pc.binary_join(rows, pa.scalar(" ", pa.large_string()))


class WordCache:
    """Memoizes an expensive function that maps each word to a list of numbers.

    Uses an open-addressing hash table over preallocated buffers, which takes about 35 bytes per
    word with no extra memory while it grows. The cache is cleared when it would exceed `max_words`.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], RaggedArray],
        dtype: type,
        max_words: int = 1_400_000,
    ):
        self._compute = compute
        self._dtype = dtype
        self._max_words = max_words
        self._start(max_words)

    def __call__(self, words: pa.LargeStringArray) -> RaggedArray:
        encoded = words.dictionary_encode()
        entries = self._entries(encoded.dictionary)
        return from_list_array(
            to_list_array(*self._values.rows()).take(entries).take(encoded.indices)
        )

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache entry index, computing and inserting any missing entries."""
        if (
            self._words.is_full
            or self._words.n_rows + len(distinct_words) > self._max_words
        ):
            self._start(max(self._max_words, len(distinct_words)))
        texts = TextBatch(distinct_words)
        slot_mask = len(self._slots) - 1
        hashes = texts.hashes(texts.offsets[:-1], texts.offsets[1:]).view(np.int64)
        slots = hashes & slot_mask
        strides = (hashes >> 32) | 1
        data, offsets = map(pa.py_buffer, self._words.rows())
        cached_words = pa.StringArray.from_buffers(self._words.n_rows, offsets, data)
        pending = np.arange(len(distinct_words))
        while len(pending := pending[self._slots[slots[pending]] >= 0]):
            slot_words = cached_words.take(self._slots[slots[pending]])
            pending = pending[
                np.asarray(pc.not_equal(slot_words, distinct_words.take(pending)))
            ]
            slots[pending] = (slots[pending] + strides[pending]) & slot_mask

        entries = self._slots[slots]
        misses = np.flatnonzero(entries < 0)
        entries[misses] = self._words.n_rows + np.arange(len(misses))
        self._values.extend(*self._compute(distinct_words.take(misses)))
        new_words = TextBatch(distinct_words.take(misses))
        self._words.extend(new_words.data, new_words.offsets)
        while len(misses):
            insertable = misses[self._slots[slots[misses]] < 0]
            self._slots[slots[insertable]] = entries[insertable]
            misses = misses[self._slots[slots[misses]] != entries[misses]]
            slots[misses] = (slots[misses] + strides[misses]) & slot_mask
        return entries

    def _start(self, capacity: int) -> None:
        self._slots = np.full(2 ** (capacity * 4 // 3).bit_length(), -1, np.int32)
        self._words, self._values = _RaggedBuffer(capacity, np.uint8), _RaggedBuffer(
            capacity, self._dtype
        )


class _RaggedBuffer:
    """An append-only ragged array. Preallocated capacity uses no physical memory until written."""

    def __init__(self, max_rows: int, dtype: type):
        self._values = np.empty(16 * max_rows, dtype)
        self._offsets = np.zeros(max_rows + 1, "i4")
        self.n_rows, self.is_full = 0, False

    def rows(self) -> RaggedArray:
        return (
            self._values[: self._offsets[self.n_rows]],
            self._offsets[: self.n_rows + 1],
        )

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        n_used = int(self._offsets[self.n_rows])
        if n_used + len(values) > len(self._values):
            self._values, self.is_full = (
                np.resize(self._values, n_used + len(values)),
                True,
            )
        self._values[n_used : n_used + len(values)] = values
        self._offsets[self.n_rows : self.n_rows + len(offsets)] = n_used + offsets
        self.n_rows += len(offsets) - 1
