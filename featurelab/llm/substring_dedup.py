"""Substring deduplication: detect repeated passages, then match them with phrase automata.

1. Generate candidates. A window's anchor (minimizer) is the minimum hash of its short n-grams, so
   identical windows have the same anchor. One anchor covers about fifteen windows. Text whose
   anchor occurs only once is unique, and the remaining passages are candidates.
2. Verify. Identical candidates are merged, and their windows are counted by a 128-bit
   fingerprint. Dropping the windows that occur once leaves the repeated phrases.
3. Match. Documents are hash-partitioned into shards of bounded size. Each shard compiles the
   phrases from its own candidates into an automaton and streams all its documents through it.

All counts use partial aggregation, and a phrase is sent to a shard once regardless of frequency.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.arrays import (
    find_consecutive_runs,
    from_list_array,
    hash_ngrams,
    row_indices_to_offsets,
    lengths_to_offsets,
    expand_ranges,
    offsets_to_row_indices,
    rolling_reduce,
    to_list_array,
)
from featurelab.llm.corpus import (
    Columns,
    ddl_to_arrow_schema,
    deduplicate_documents,
    join_with_bitmap_filter,
    map_text_batches,
    build_arrow_table,
)
from featurelab.llm.phrase_automata import mark_covered_words
from featurelab.llm.texts import Spans, TextBatch, to_string_array
from featurelab.operators.joins import Lookup, join_lookups
from featurelab.sources.workspace import Materializer, scratch_tables, stage

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long,"
    " removed array<struct<start: long, length: long>>, kept_text string"
)

# Longer runs are split into overlapping phrases to limit the depth of the automaton.
_WINDOWS_PER_PHRASE = 256


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 35,
    shard_bytes: int = 2**20,
) -> DataFrame:
    """Remove every word that is part of a repeated sequence of `window` consecutive words.

    Repeats within a document count too, and all occurrences are removed. Words are split on ASCII
    whitespace and compared without normalization. The result has `doc_id`, `n_words`, `n_removed`,
    `removed` (runs of word positions) and `kept_text` (the text without the removed words and
    their trailing whitespace). Null or blank texts have no words, and nothing is removed from
    texts shorter than a window. Rows with a null id are dropped, duplicate ids keep the minimum
    text, and empty input returns no rows. Texts are never truncated, and other columns are ignored.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, got {window}")
    docs = deduplicate_documents(docs, id_col, text_col)
    with scratch_tables(docs.sparkSession) as store:
        anchors = store(_compute_anchors(docs, window))
        [n_bytes] = anchors.agg(F.sum(F.col("n_bytes") + 64)).first()
        shard = F.pmod(
            F.xxhash64("doc_id"), F.lit(math.ceil((n_bytes or 1) / shard_bytes))
        )
        candidate_spans = store(_find_repeated_anchor_spans(anchors, store))
        candidates = store(
            _extract_candidate_passages(
                join_with_bitmap_filter(docs, candidate_spans), window, shard
            )
        )
        phrases = stage(_confirm_repeated_phrases(candidates, window, store))
    return _remove_phrases(docs.withColumn("shard", shard), phrases)


@dataclass(frozen=True)
class _Windows:
    """Sliding windows over a text batch, each identified by its first word's index in the batch."""

    texts: TextBatch
    width: int
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, width: int) -> "_Windows":
        texts = TextBatch(column)
        starts, ends, offsets = texts.words()
        window_ids = expand_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0)
        )
        return cls(
            texts, width, starts, ends, offsets, texts.hashes(starts, ends), window_ids
        )

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor and the offsets of the spans of windows sharing an anchor.

        A span ends once the window slides past the anchor's first occurrence, so identical windows
        fall in different spans even when a text repeats with a short period.
        """
        ngram_size = math.ceil(self.width / 4)
        ngram_hashes = hash_ngrams(self.hashes, ngram_size)
        anchors = rolling_reduce(ngram_hashes, self.width - ngram_size + 1, np.minimum)[
            self.numbers
        ]
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = (anchors[1:] != anchors[:-1]) | (np.diff(self.numbers) > 1)
        is_boundary[1:] |= ngram_hashes[self.numbers] == anchors
        return anchors.view(np.int64), np.flatnonzero(is_boundary)

    def rows(self, window_ids: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each window."""
        return np.searchsorted(self.offsets, window_ids, side="right") - 1

    def passages(self, window_ids: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return the row index and text of each passage covered by the ascending `window_ids`."""
        rows = self.rows(window_ids)
        _, lengths = find_consecutive_runs(window_ids + rows)
        is_start = (
            expand_ranges(np.zeros_like(lengths), lengths) % _WINDOWS_PER_PHRASE == 0
        )
        first_word = window_ids[is_start]
        last_word = window_ids[np.roll(is_start, -1)] + self.width - 1
        return rows[is_start], self.texts.slices(
            self.starts[first_word], self.ends[last_word]
        )


def _compute_anchors(docs: DataFrame, width: int) -> DataFrame:
    def compute_batch_anchors(batch: pa.RecordBatch) -> Columns:
        windows = _Windows.of(batch["text"], width)
        anchors, span_offsets = windows.anchors()
        span_starts = span_offsets[:-1]
        offsets = np.searchsorted(windows.numbers[span_starts], windows.offsets)
        return [
            batch["doc_id"],
            np.diff(windows.texts.offsets),
            to_list_array(anchors[span_starts], offsets),
        ]

    return map_text_batches(
        docs, compute_batch_anchors, "doc_id long, n_bytes long, anchors array<long>"
    )


def _find_repeated_anchor_spans(anchors: DataFrame, store: Materializer) -> DataFrame:
    """Return the indices of spans whose anchor occurs more than once, grouped by document."""
    spans = anchors.select("doc_id", F.posexplode("anchors").alias("stretch", "anchor"))
    repeated_anchors = store(spans.groupBy("anchor").count().filter("count > 1"))
    candidate_spans = join_lookups(
        spans, Lookup(repeated_anchors, ["anchor"], is_small=False)
    ).filter("count > 1")
    span_indices = F.sort_array(F.collect_list("stretch"))
    return candidate_spans.groupBy("doc_id").agg(span_indices.alias("stretches"))


def _extract_candidate_passages(
    candidate_docs: DataFrame, width: int, shard: Column
) -> DataFrame:
    def extract_passages(batch: pa.RecordBatch) -> Columns:
        windows = _Windows.of(batch["text"], width)
        _, span_offsets = windows.anchors()
        doc_span_indices, offsets = from_list_array(batch["stretches"])
        first_span_by_row = np.searchsorted(
            windows.numbers[span_offsets[:-1]], windows.offsets
        )
        batch_span_indices = (
            doc_span_indices + first_span_by_row[offsets_to_row_indices(offsets)]
        )
        window_indices = expand_ranges(
            span_offsets[batch_span_indices], np.diff(span_offsets)[batch_span_indices]
        )
        rows, passages = windows.passages(windows.numbers[window_indices])
        return [batch["doc_id"].take(rows), passages]

    candidates = map_text_batches(
        candidate_docs, extract_passages, "doc_id long, text string"
    )
    return candidates.select(
        shard.alias("shard"), F.unhex(F.md5("text")).alias("digest"), "text"
    )


def _confirm_repeated_phrases(
    candidates: DataFrame, width: int, store: Materializer
) -> DataFrame:
    """Return each shard's phrases: the parts of its candidates in which every window is repeated."""
    passage_counts = candidates.groupBy("digest", "text").agg(
        F.count("*").alias("copies")
    )
    passages = store(
        passage_counts.withColumn("passage", F.monotonically_increasing_id())
    )

    def fingerprint_windows(batch: pa.RecordBatch) -> Columns:
        windows = _Windows.of(batch["text"], width)
        rows = windows.rows(windows.numbers)
        window_hashes = hash_ngrams(windows.hashes, width)[windows.numbers].view(
            np.int64
        )
        passage_columns = [batch[name].take(rows) for name in ("copies", "passage")]
        return [
            windows.anchors()[0],
            window_hashes,
            *passage_columns,
            windows.numbers - windows.offsets[rows],
        ]

    def drop_unique_windows(batch: pa.RecordBatch) -> Columns:
        windows = _Windows.of(batch["text"], width)
        unique_positions, offsets = from_list_array(batch["lone"])
        is_repeated = np.ones(len(windows.starts), bool)
        is_repeated[
            unique_positions + windows.offsets[offsets_to_row_indices(offsets)]
        ] = False
        rows, phrases = windows.passages(windows.numbers[is_repeated[windows.numbers]])
        return [
            batch["digest"],
            to_list_array(phrases, row_indices_to_offsets(rows, len(batch))),
        ]

    ddl = "anchor long, hash long, copies long, passage long, place int"
    by_window = map_text_batches(
        passages.drop("digest"), fingerprint_windows, ddl
    ).groupBy("anchor", "hash")
    # For a window that occurs once, min() returns its only location.
    location_aggs = [F.min(name).alias(name) for name in ("passage", "place")]
    window_counts = by_window.agg(*location_aggs, F.sum("copies").alias("n"))
    unique_windows = (
        window_counts.filter("n = 1")
        .groupBy("passage")
        .agg(F.collect_list("place").alias("lone"))
    )
    annotated = passages.join(unique_windows.hint("merge"), "passage", "left").select(
        "digest", "text", "lone"
    )
    phrases = map_text_batches(
        annotated, drop_unique_windows, "digest binary, phrases array<string>"
    )
    shard_phrases = (
        candidates.select("shard", "digest")
        .distinct()
        .join(phrases.hint("merge"), "digest")
    )
    return shard_phrases.select("shard", F.explode("phrases").alias("phrase"))


def _remove_phrases(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    schema = ddl_to_arrow_schema(_RESULT_SCHEMA)

    def process_shard(shard_docs: pa.Table, shard_phrases: pa.Table) -> pa.Table:
        texts = TextBatch(shard_docs["text"])
        starts, ends, offsets = words = texts.words()
        is_covered = mark_covered_words(
            texts.slices(starts, ends), offsets, shard_phrases["phrase"]
        )
        counts = [np.diff(offsets), np.diff(lengths_to_offsets(is_covered)[offsets])]
        return build_arrow_table(
            [
                shard_docs["doc_id"],
                *counts,
                *_remove_covered_words(texts, words, is_covered),
            ],
            schema,
        )

    return (
        docs.groupBy("shard")
        .cogroup(phrases.groupBy("shard"))
        .applyInArrow(process_shard, _RESULT_SCHEMA)
    )


def _remove_covered_words(
    texts: TextBatch, words: Spans, is_covered: np.ndarray
) -> Columns:
    """Return each text's (start, length) runs of covered words and the text with them removed."""
    word_indices = np.flatnonzero(is_covered)
    rows = np.searchsorted(words.offsets, word_indices, side="right") - 1
    _, lengths = find_consecutive_runs(word_indices + rows)
    rows, run_starts = (
        values[lengths_to_offsets(lengths)[:-1]] for values in (rows, word_indices)
    )
    runs = pa.StructArray.from_arrays(
        [run_starts - words.offsets[rows], lengths], ["start", "length"]
    )
    run_offsets = row_indices_to_offsets(rows, len(texts))
    next_word_starts = np.append(words.starts, len(texts.data))[run_starts + lengths]
    n_bytes = (
        np.minimum(next_word_starts, texts.offsets[rows + 1]) - words.starts[run_starts]
    )
    kept_bytes = np.delete(texts.data, expand_ranges(words.starts[run_starts], n_bytes))
    return [
        to_list_array(runs, run_offsets),
        to_string_array(
            kept_bytes, texts.offsets - lengths_to_offsets(n_bytes)[run_offsets]
        ),
    ]
