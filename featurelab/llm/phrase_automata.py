"""Whole-word phrase matching in sharded documents using Aho-Corasick automata."""

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa

from featurelab.llm.arrays import slice_by_weight
from featurelab.llm.texts import TextBatch

# A trie node's children are searched linearly, so each word is encoded as three characters from
# small alphabets. The alphabets are disjoint so that matches can only start at word boundaries.
_LETTERS_PER_WORD = 3
_ALPHABET = 32

# Word budget per automaton. A shard's phrases are split across as many automata as needed.
_WORDS_PER_AUTOMATON = 2**18

# The automaton keeps a wide-character copy of its input, so shards are scanned in chunks.
_WORDS_PER_SCAN = 2**18


def mark_covered_words(
    words: pa.Array, offsets: np.ndarray, phrases: pa.Array
) -> np.ndarray:
    """Return a mask of the words covered by a phrase match. `offsets` are document boundaries."""
    phrase_texts = TextBatch(phrases)
    spans = phrase_texts.words()
    all_words = pa.concat_arrays([phrase_texts.slices(spans.starts, spans.ends), words])
    codes = np.asarray(all_words.dictionary_encode().indices)
    # Code 0 is reserved as the document separator and never appears in a phrase.
    phrase_codes, codes = np.split(codes + 1, [len(spans.starts)])
    stream = np.insert(codes, offsets[1:], 0)
    bounds = offsets + np.arange(len(offsets))
    coverage_deltas = np.zeros(len(stream) + 1, np.int64)
    for automaton in _build_automata(phrase_codes, spans.offsets):
        for chunk in slice_by_weight(np.diff(bounds), _WORDS_PER_SCAN):
            chunk_start = int(bounds[chunk.start])
            for last_char_idx, n_words in automaton.iter(
                _codes_to_string(stream[chunk_start : bounds[chunk.stop]])
            ):
                end = chunk_start + last_char_idx // _LETTERS_PER_WORD + 1
                coverage_deltas[end - n_words] += 1
                coverage_deltas[end] -= 1
    return np.cumsum(coverage_deltas[:-1])[stream > 0] > 0


def _build_automata(
    codes: np.ndarray, offsets: np.ndarray
) -> Iterator[ahocorasick.Automaton]:
    encoded = _codes_to_string(codes)
    bounds = offsets.tolist()
    for chunk in slice_by_weight(np.diff(offsets), _WORDS_PER_AUTOMATON):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for start, end in zip(bounds[chunk], bounds[chunk.start + 1 :]):
            phrase = encoded[_LETTERS_PER_WORD * start : _LETTERS_PER_WORD * end]
            automaton.add_word(phrase, end - start)
        if len(automaton):
            automaton.make_automaton()
            yield automaton


def _codes_to_string(codes: np.ndarray) -> str:
    high, low = np.divmod(codes, _ALPHABET)
    code_points = np.column_stack([low, high % _ALPHABET, high // _ALPHABET])
    code_points += 1 + _ALPHABET * np.arange(_LETTERS_PER_WORD, dtype=code_points.dtype)
    return code_points.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
