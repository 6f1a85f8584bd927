"""Fuzzy matching of words against a lexicon, using Levenshtein automata intersected with a trie.

Each word has its own automaton, stored as bitsets: bit `i` of row `d` is set if the current trie
prefix is within `d` edits of the word's first `i` characters. All words traverse the trie together
in breadth-first order, and a branch is pruned for a word once its automaton has no active states.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featurelab.llm.arrays import find_sorted, row_indices_to_offsets, expand_ranges
from featurelab.llm.texts import TextBatch

# Minimum term lengths at which one and two edits are allowed, respectively.
EDIT_LENGTH_THRESHOLDS = (5, 9)
MAX_EDITS = len(EDIT_LENGTH_THRESHOLDS)

# Ensures that a word MAX_EDITS longer than the longest term still fits in a 64-bit bitset.
MAX_TERM_LENGTH = 62 - MAX_EDITS

_WORDS_PER_BATCH = 1024
_ONE = np.uint64(1)


class LexiconTrie:
    """A trie of distinct terms, indexed so that each node's children are contiguous."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"a term has from 1 to {MAX_TERM_LENGTH} characters")
        prefixes = {term[:end] for term in terms for end in range(1, len(term) + 1)}
        nodes = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        node_ids = {prefix: node_id for node_id, prefix in enumerate(nodes)}
        parents = np.array([node_ids[prefix[:-1]] for prefix in nodes[1:]], np.int64)
        code_points = [ord(prefix[-1]) if prefix else 0 for prefix in nodes]
        self._n_terms = len(terms)
        self._depth = len(nodes[-1])
        self._children = 1 + row_indices_to_offsets(parents, len(nodes))
        self._alphabet, self._letters = np.unique(code_points, return_inverse=True)
        self._terms = np.full(len(nodes), -1)
        self._most_edits = np.zeros(len(nodes), np.int64)
        for index, term in enumerate(terms):
            self._terms[node_ids[term]] = index
            path = [node_ids[term[:end]] for end in range(len(term) + 1)]
            self._most_edits[path] = np.maximum(
                self._most_edits[path], allowed_edits(len(term))
            )

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index and edit distance, or -1 for both if none matches.

        A match must be within the term's `allowed_edits`. Ties go to the first term in the lexicon.
        """
        lengths = np.asarray(pc.utf8_length(words), np.int64)
        no_match_score = (MAX_EDITS + 1) * self._n_terms
        best_scores = np.full(len(words), no_match_score)
        candidates = np.flatnonzero(lengths <= self._depth + MAX_EDITS)
        for start in range(0, len(candidates), _WORDS_PER_BATCH):
            batch_indices = candidates[start : start + _WORDS_PER_BATCH]
            best_scores[batch_indices] = self._walk(
                words.take(batch_indices), lengths[batch_indices], no_match_score
            )
        distances, term_ids = np.divmod(best_scores, max(self._n_terms, 1))
        return np.where(best_scores < no_match_score, term_ids, -1), np.where(
            best_scores < no_match_score, distances, -1
        )

    def _walk(
        self, words: pa.Array, lengths: np.ndarray, no_match_score: int
    ) -> np.ndarray:
        """Traverse the trie to find each word's lowest score: distance * n_terms + term index."""
        char_masks = self._letter_positions(words, lengths)
        accept_masks = _ONE << lengths.astype(np.uint64)
        max_word_edits = allowed_edits(lengths + MAX_EDITS)
        best_scores = np.full(len(words), no_match_score)
        word_ids = np.arange(len(words))
        nodes = np.zeros(len(words), np.int64)
        initial_states = np.array(
            [2 ** (edits + 1) - 1 for edits in range(MAX_EDITS + 1)], np.uint64
        )
        states = np.repeat(initial_states[:, None], len(words), axis=1)
        for depth in range(1, self._depth + 1):
            fan_out = self._children[nodes + 1] - self._children[nodes]
            nodes = expand_ranges(self._children[nodes], fan_out)
            word_ids = np.repeat(word_ids, fan_out)
            prev_states = np.repeat(states, fan_out, axis=1)
            states = (prev_states << _ONE) & char_masks[word_ids, self._letters[nodes]]
            for edits in range(1, MAX_EDITS + 1):
                # Apply the deletion, substitution and insertion transitions.
                states[edits] |= prev_states[edits - 1] | (
                    (prev_states[edits - 1] | states[edits - 1]) << _ONE
                )
            edit_budget = np.minimum(self._most_edits[nodes], max_word_edits[word_ids])
            active = np.flatnonzero(states[edit_budget, np.arange(len(nodes))])
            if not len(active):
                break
            nodes = nodes[active]
            word_ids = word_ids[active]
            states = states[:, active]
            terminals = np.flatnonzero(self._terms[nodes] >= 0)
            distances = (
                states[:, terminals] & accept_masks[word_ids[terminals]] == 0
            ).sum(axis=0)
            is_match = distances <= allowed_edits(depth)
            scores = distances * self._n_terms + self._terms[nodes[terminals]]
            np.minimum.at(best_scores, word_ids[terminals[is_match]], scores[is_match])
        return best_scores

    def _letter_positions(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Build bitmasks of the one-based positions of each trie character in each word."""
        code_points = np.frombuffer(
            TextBatch(words).data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_indices = find_sorted(self._alphabet, code_points)
        bits = _ONE << expand_ranges(np.ones_like(lengths), lengths).astype(np.uint64)
        # Characters outside the trie's alphabet map to an extra last column, which is never read.
        char_masks = np.zeros((len(words), len(self._alphabet) + 1), np.uint64)
        np.add.at(
            char_masks, (np.repeat(np.arange(len(words)), lengths), char_indices), bits
        )
        return char_masks


def allowed_edits(term_length: int | np.ndarray) -> int | np.ndarray:
    """Return the maximum Levenshtein distance allowed for a term of the given length."""
    return np.searchsorted(EDIT_LENGTH_THRESHOLDS, term_length, side="right")
