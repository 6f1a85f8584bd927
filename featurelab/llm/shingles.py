"""Word shingle sets and exact intersection sizes between two bounded collections of sets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featurelab.llm.arrays import (
    slice_by_weight,
    find_sorted,
    hash_ngrams,
    lengths_to_offsets,
    expand_ranges,
    offsets_to_row_indices,
    find_run_starts,
)
from featurelab.llm.texts import TextBatch

# For tokens shared by at least this fraction of pairs, a matrix product beats enumerating pairs.
_DENSE_TOKEN_FRACTION = 1 / 256
_COLUMNS_PER_PRODUCT = 2048
_PAIRS_PER_BATCH = 2**20


class TokenSets(NamedTuple):
    """Sets of 64-bit tokens stored as a flat array with offsets, each sorted in ascending order."""

    tokens: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def build_shingle_sets(column: pa.Array, width: int) -> TokenSets:
    """Return the distinct hashed `width`-word shingles of each text, after ASCII lowercasing.

    A text shorter than `width` words yields one shingle of all its words, or none if it has no words.
    """
    texts = TextBatch(pc.ascii_lower(column))
    starts, ends, word_offsets = texts.words()
    hashes = texts.hashes(starts, ends)
    n_words = np.diff(word_offsets)
    widths = np.minimum(n_words, width)
    counts = np.where(n_words > 0, n_words - widths + 1, 0)
    shingle_starts = expand_ranges(word_offsets[:-1], counts)
    shingle_widths = np.repeat(widths, counts)
    tokens = np.empty(len(shingle_starts), np.int64)
    offsets = lengths_to_offsets(counts)
    for n in np.unique(widths[widths > 0]).tolist():
        mask = shingle_widths == n
        if n == width:
            tokens[mask] = hash_ngrams(hashes, n).view(np.int64)[shingle_starts[mask]]
        else:
            short_text_hashes = hashes[
                (shingle_starts[mask, None] + np.arange(n)).ravel()
            ]
            tokens[mask] = (hash_ngrams(short_text_hashes, n)[::n] + np.uint64(n)).view(
                np.int64
            )
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        tokens[start:end].sort()
    distinct_idx = find_run_starts(tokens, offsets_to_row_indices(offsets))
    return TokenSets(tokens[distinct_idx], np.searchsorted(distinct_idx, offsets))


class InvertedIndex:
    """Maps each token to a posting list of the sets that contain it."""

    def __init__(self, sets: TokenSets):
        order = np.argsort(sets.tokens)
        self._starts = find_run_starts(sets.tokens[order])
        self._tokens = sets.tokens[order[self._starts]]
        self._lengths = np.diff(self._starts, append=len(order))
        self._holders = offsets_to_row_indices(sets.offsets)[order]
        self.sizes = sets.sizes

    def overlaps(self, queries: TokenSets) -> np.ndarray:
        """Return the intersection size of each query (row) with each indexed set (column)."""
        shape = (len(queries.sizes), len(self.sizes))
        token_idx = find_sorted(self._tokens, queries.tokens)
        rows = offsets_to_row_indices(queries.offsets)[token_idx >= 0]
        token_idx = token_idx[token_idx >= 0]
        n_pairs = np.bincount(token_idx, minlength=len(self._tokens)) * self._lengths
        is_dense = n_pairs >= _DENSE_TOKEN_FRACTION * shape[0] * shape[1]
        dense_mask = is_dense[token_idx]
        counts = self._count_pairs(rows[~dense_mask], token_idx[~dense_mask], shape)
        rows = rows[dense_mask]
        columns = (np.cumsum(is_dense) - 1)[token_idx[dense_mask]]
        dense_token_idx = np.flatnonzero(is_dense)
        for start in range(0, len(dense_token_idx), _COLUMNS_PER_PRODUCT):
            chunk = dense_token_idx[start : start + _COLUMNS_PER_PRODUCT]
            query_matrix, index_matrix = (
                np.zeros((n_sets, len(chunk)), np.float32) for n_sets in shape
            )
            in_chunk = (columns >= start) & (columns < start + len(chunk))
            query_matrix[rows[in_chunk], columns[in_chunk] - start] = 1
            index_matrix[
                self._postings(chunk),
                np.repeat(np.arange(len(chunk)), self._lengths[chunk]),
            ] = 1
            counts += (query_matrix @ index_matrix.T).astype(np.int64)
        return counts

    def _postings(self, token_idx: np.ndarray) -> np.ndarray:
        return self._holders[
            expand_ranges(self._starts[token_idx], self._lengths[token_idx])
        ]

    def _count_pairs(
        self, rows: np.ndarray, token_idx: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        counts = np.zeros(shape[0] * shape[1], np.int64)
        lengths = self._lengths[token_idx]
        for chunk in slice_by_weight(lengths, _PAIRS_PER_BATCH):
            flat_indices = np.repeat(
                rows[chunk] * shape[1], lengths[chunk]
            ) + self._postings(token_idx[chunk])
            counts += np.bincount(flat_indices, minlength=len(counts))
        return counts.reshape(shape)
