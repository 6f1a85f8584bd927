"""Toxicity scoring from exact and fuzzy lexicon matches, weighted by the surrounding context."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.arrays import (
    RaggedArray,
    row_indices_to_offsets,
    lengths_to_offsets,
    expand_ranges,
    find_run_starts,
    to_list_array,
)
from featurelab.llm.corpus import Columns, select_id_and_text, map_text_batches
from featurelab.llm.levenshtein import LexiconTrie
from featurelab.llm.texts import Spans, TextBatch, WordCache
from featurelab.llm.toxic_lexicon import Lexicon

# Cues for reported speech and direct address in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = (
    "said says called calling wrote quoted quotes tweeted word term slur insult "
    "sagte nannte schrieb wort traité écrit terme dijo llamó escribió palabra"
)
_SECOND_PERSON_WORDS = "you your yourself du dich dein tu toi vous tú eres usted"
_OPEN_QUOTE_PATTERN = r"""(^|[\s:(])["“„«‘][^"“”»]*$"""
_CLOSE_QUOTE_PATTERN = r"""^[^"„«]*["“”»’]"""

# Only this many top-scoring terms count per text, so that length alone does not inflate the score.
_TERMS_PER_TEXT = 3

# Calibration counts labels at this many knots, evenly spaced in -log(1 - score).
_N_KNOTS = 32
_KNOT_STEP = 0.25


@dataclass(frozen=True)
class ContextSettings:
    """The context window (`words` on each side of a hit) and each cue's log-odds adjustment."""

    words: int = 8
    quoted: float = -4.0
    reported: float = -2.5
    addressed: float = 1.0


class Calibration(NamedTuple):
    """An increasing, piecewise linear map from the combined hit score to the toxic text rate."""

    scores: tuple[float, ...] = (0.0, 1.0)
    shares: tuple[float, ...] = (0.0, 1.0)


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.7,
    context: ContextSettings = ContextSettings(),
    calibration: Calibration = Calibration(),
) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1), `predicted` (1 if >= `threshold`) and `hits`.

    A hit has the word's `position`, the lower-cased `word`, the matched `term`, their edit
    `distance` and a `score`: the lexicon weight, lowered for quotations and reported speech and
    raised for direct address. The text's score is the noisy-OR of its top-scoring terms, mapped
    through `calibration`. A null or empty text, or an empty lexicon, yields no hits and a raw score
    of 0. Every row is scored independently, including duplicates and rows with a null id. No
    shuffle is needed. Texts are never truncated, and other columns are ignored. An empty input
    returns no rows.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"lexicon": tuple(lexicon)}
    )

    def score_batch(batch: pa.RecordBatch) -> Columns:
        # Cache the matcher on the broadcast value so all tasks in this worker process reuse it.
        state = broadcast_state.value
        worker_lexicon = Lexicon(*broadcast_state.value["lexicon"])
        if "matcher" not in state:
            state["matcher"] = _build_term_matcher(worker_lexicon)
        texts = TextBatch(pc.utf8_lower(batch["text"]))
        spans = texts.bare_words()
        words = texts.slices(spans.starts, spans.ends)
        matches, offsets = state["matcher"](words)
        hit_indices, (term_ids, distances) = (
            np.flatnonzero(np.diff(offsets)),
            matches.reshape(-1, 2).T,
        )
        row_indices = np.searchsorted(spans.offsets, hit_indices, side="right") - 1
        weights = worker_lexicon.weights[term_ids, distances]
        odds = (
            weights
            / (1 - weights)
            * np.exp(
                _score_context_cues(texts, spans, hit_indices, row_indices, context)
            )
        )
        probs = odds / (1 + odds)
        matched_terms = pa.array(
            [worker_lexicon.terms[term_id] for term_id in term_ids], pa.string()
        )
        fields = [
            hit_indices - spans.offsets[row_indices],
            words.take(hit_indices),
            matched_terms,
            distances,
            probs,
        ]
        hits = pa.StructArray.from_arrays(
            fields, ["position", "word", "term", "distance", "score"]
        )
        scores = np.interp(
            _noisy_or_top_terms(row_indices, term_ids, probs, len(batch)), *calibration
        )
        hits_by_row = to_list_array(
            hits, row_indices_to_offsets(row_indices, len(batch))
        )
        return [
            batch["doc_id"],
            scores,
            (scores >= threshold).astype(np.int32),
            hits_by_row,
        ]

    hit_type = "struct<position: long, word: string, term: string, distance: int, score: double>"
    schema = f"doc_id long, score double, predicted int, hits array<{hit_type}>"
    return map_text_batches(
        select_id_and_text(docs, id_col, text_col), score_batch, schema
    )


def calibrate(
    labelled_df: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    label_col: str = "toxic",
    context: ContextSettings = ContextSettings(),
) -> Calibration:
    """Fit a mapping from raw scores to observed toxic rates on all labelled rows.

    Uses isotonic regression on a histogram. Each bin is smoothed with one perfectly calibrated
    pseudo-observation, so scores with no labelled rows stay roughly unchanged.
    """
    docs = labelled_df.select(text_col, F.col(label_col).cast("int")).toDF(
        "text", "label"
    )
    # Pass the label through as the id column to avoid a join.
    scored_df = score_toxicity(
        docs.dropna(subset="label"), lexicon, id_col="label", context=context
    )
    knot = F.least(
        F.round(-F.log1p(-F.col("score")) / _KNOT_STEP).cast("int"), F.lit(_N_KNOTS - 1)
    )
    histogram = scored_df.groupBy(knot).agg(
        F.count_if(F.col("doc_id") == 1), F.count("*")
    )
    scores = -np.expm1(-_KNOT_STEP * np.arange(_N_KNOTS))
    counts = np.column_stack([scores, np.ones(_N_KNOTS)])
    for bin_index, *bin_counts in histogram.collect():
        counts[bin_index] += bin_counts

    def compute_pooled_rate(first: int, last: int) -> float:
        return np.divide(*counts[first : last + 1].sum(axis=0))

    toxic_rates = [
        max(
            min(compute_pooled_rate(first, last) for last in range(i, _N_KNOTS))
            for first in range(i + 1)
        )
        for i in range(_N_KNOTS)
    ]
    # Blend in 1% of the raw score to preserve the ranking of texts whose bins were pooled.
    return Calibration(
        (*scores, 1.0), (*(0.99 * np.array(toxic_rates) + 0.01 * scores), 1.0)
    )


def _build_term_matcher(lexicon: Lexicon) -> WordCache:
    """Build a cached matcher that maps each word to [term id, edit distance], or [] if unmatched."""
    trie = LexiconTrie(lexicon.terms)
    harmless = pa.array(lexicon.harmless, pa.large_string())

    def match_words(words: pa.Array) -> RaggedArray:
        term_ids, distances = trie.nearest(words)
        is_hit = (term_ids >= 0) & ~np.asarray(pc.is_in(words, harmless))
        return np.column_stack([term_ids, distances])[
            is_hit
        ].ravel(), lengths_to_offsets(2 * is_hit)

    return WordCache(match_words, np.int32)


def _score_context_cues(
    texts: TextBatch,
    spans: Spans,
    hit_indices: np.ndarray,
    row_indices: np.ndarray,
    context: ContextSettings,
) -> np.ndarray:
    """Return the log-odds adjustment from the context window around each hit."""
    first = hit_indices - context.words
    last = hit_indices + context.words
    starts = spans.starts.take(first, mode="clip")
    ends = spans.ends.take(last, mode="clip")
    starts = np.where(
        first < spans.offsets[row_indices], texts.offsets[row_indices], starts
    )
    ends = np.where(
        last >= spans.offsets[row_indices + 1], texts.offsets[row_indices + 1], ends
    )
    before = texts.slices(starts, spans.starts[hit_indices])
    after = texts.slices(spans.ends[hit_indices], ends)

    def contains(snippets: pa.Array, pattern: str) -> np.ndarray:
        return np.asarray(pc.match_substring_regex(snippets, pattern))

    def to_regex(cues: str) -> str:
        return rf"(^|\PL)({cues.replace(' ', '|')})(\PL|$)"

    quoted = contains(before, _OPEN_QUOTE_PATTERN) & contains(
        after, _CLOSE_QUOTE_PATTERN
    )
    reported = contains(before, to_regex(_REPORTED_SPEECH_WORDS))
    addressed = (
        contains(before, to_regex(_SECOND_PERSON_WORDS))
        | contains(after, to_regex(_SECOND_PERSON_WORDS))
    ) & ~quoted
    return (
        context.quoted * quoted
        + context.reported * reported
        + context.addressed * addressed
    )


def _noisy_or_top_terms(
    row_indices: np.ndarray, term_ids: np.ndarray, probs: np.ndarray, n_rows: int
) -> np.ndarray:
    order = np.lexsort((-probs, term_ids, row_indices))
    best_per_term = order[find_run_starts(row_indices[order], term_ids[order])]
    best_per_term = best_per_term[
        np.lexsort((-probs[best_per_term], row_indices[best_per_term]))
    ]
    offsets = row_indices_to_offsets(row_indices[best_per_term], n_rows)
    top_hits = best_per_term[
        expand_ranges(offsets[:-1], np.minimum(np.diff(offsets), _TERMS_PER_TEXT))
    ]
    return 1 - np.exp(
        np.bincount(row_indices[top_hits], np.log1p(-probs[top_hits]), n_rows)
    )
