"""Batch tokenization that matches the `tokenizers` library but encodes each distinct word once."""

import hashlib
import json
import os
import re
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from featurelab.llm.arrays import (
    RaggedArray,
    from_list_array,
    row_indices_to_offsets,
    lengths_to_offsets,
    to_list_array,
)
from featurelab.llm.texts import TextBatch, WordCache, join_words, to_string_array

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Normalizer and pre-tokenizer steps that process each word independently. The splitting steps
# also guarantee that no token crosses a word boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_NEUTRAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

_WORDS_PER_CALL = 2048


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class TokenizerCodec:
    """Encodes and decodes batches, with no added special tokens, truncation or padding.

    The text of a special token is encoded as that token, as the library does by default.
    """

    def __init__(self, definition: str):
        can_encode_by_word, self._n_ids = _inspect_tokenizer(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        id_dtype = np.uint16 if self._n_ids <= 2**16 else np.int32
        self._memo = (
            WordCache(partial(_encode_words, self._tokenizer), id_dtype)
            if can_encode_by_word
            else None
        )

    def encode(self, column: pa.Array) -> RaggedArray:
        """Return the concatenated token ids of all texts and their row offsets."""
        if self._memo is None:
            encode = self._tokenizer.encode
            ids = [
                encode(text or "", add_special_tokens=False).ids
                for text in column.to_pylist()
            ]
            return from_list_array(pa.array(ids, pa.list_(pa.int32())))
        texts = TextBatch(column)
        boundaries = _find_word_boundaries(texts)
        ids, offsets = self._memo(to_string_array(texts.data, boundaries))
        return ids.astype(np.int32), offsets[np.searchsorted(boundaries, texts.offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of ids to text, including special tokens. Unknown ids are skipped."""
        in_vocab = (ids >= 0) & (ids < self._n_ids)
        if not in_vocab.all():
            ids, offsets = ids[in_vocab], lengths_to_offsets(in_vocab)[offsets]
        if self._tokenizer.decoder is None and not self._tokens.null_count:
            return join_words(self._tokens.take(ids), offsets)
        rows = (ids[start:end].tolist() for start, end in zip(offsets, offsets[1:]))
        return pa.array(
            [self._tokenizer.decode(row, False) for row in rows], pa.large_string()
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self._tokenizer.id_to_token, range(self._n_ids)), pa.large_string()
        )


class BroadcastTokenizer:
    """A tokenizer file, read on the driver and broadcast to the executors.

    `version` combines the file name and a content hash, so a changed vocabulary is a new version.
    """

    def __init__(self, spark: SparkSession, path: str):
        content = Path(path).read_bytes()
        self.version = f"{Path(path).stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        self._state = spark.sparkContext.broadcast({"definition": content.decode()})

    def codec(self) -> TokenizerCodec:
        """Return this process's codec, stored on the broadcast so tasks reuse its word cache."""
        state = self._state.value
        if "codec" not in state:
            state["codec"] = TokenizerCodec(state["definition"])
        return state["codec"]


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> RaggedArray:
    id_chunks = [pa.array([], pa.list_(pa.int32()))]
    for start in range(0, len(words), _WORDS_PER_CALL):
        word_batch = (
            words.slice(start, _WORDS_PER_CALL).to_numpy(zero_copy_only=False).tolist()
        )
        encoding = tokenizer.encode(
            word_batch, is_pretokenized=True, add_special_tokens=False
        )
        offsets = row_indices_to_offsets(
            np.array(encoding.word_ids, np.int64), len(word_batch)
        )
        id_chunks.append(to_list_array(np.array(encoding.ids, np.int32), offsets))
    return from_list_array(pa.concat_arrays(id_chunks))


def _find_word_boundaries(texts: TextBatch) -> np.ndarray:
    """Return byte offsets no token spans: where whitespace begins or `,` or `.` follows a letter."""
    data, is_space = texts.data, texts.is_space()
    is_letter = (data | 32) - np.uint8(97) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] > is_space[:-1]) | (
        is_letter[:-1] & ((data[1:] | 2) == ord("."))
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data > 127)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _MULTIBYTE_SPACE_BYTES)]
    ] = False
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _inspect_tokenizer(definition: dict) -> tuple[bool, int]:
    """Return whether the tokenizer can be applied word by word, and the size of its id range."""
    vocabulary = definition["model"]["vocab"]
    ids = (
        [*vocabulary.values()]
        if isinstance(vocabulary, dict)
        else [len(vocabulary) - 1]
    )
    ids += [token["id"] for token in definition.get("added_tokens", [])]
    return _respects_word_boundaries(definition), max(ids) + 1


def _respects_word_boundaries(definition: dict) -> bool:
    """Return whether splitting at `_find_word_boundaries` is known to preserve the token ids."""

    def get_steps(component: str, steps_key: str) -> list[dict]:
        return (
            definition[component].get(steps_key, [definition[component]])
            if definition.get(component)
            else []
        )

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    other_steps = get_steps("normalizer", "normalizers") + remaining_steps
    unsafe_tokens = [
        token
        for token in definition.get("added_tokens", [])
        if re.search(r"[\s.,]", token["content"])
        or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
    ]
    return (
        matches_any(splitter, _SPLITTING_STEPS)
        and all(matches_any(step, _NEUTRAL_STEPS) for step in other_steps)
        and not unsafe_tokens
    )
