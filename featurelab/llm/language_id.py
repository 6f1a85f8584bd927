"""Language identification using a byte-level CNN applied to every window of a text."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    offsets_to_row_indices,
)
from featurelab.llm.byte_cnn import ByteCnn, train_byte_cnn
from featurelab.llm.corpus import (
    Columns,
    select_id_and_text,
    map_text_batches,
    normalize_text,
)
from featurelab.llm.texts import TextBatch
from featurelab.operators.joins import Lookup, join_lookups
from featurelab.sources.workspace import scratch_tables

UNDETERMINED = "und"
WINDOW_BYTES = 128

_LETTER_PATTERN = r"\p{L}"

# Cap the training windows per document so long documents do not dominate the sample.
_WINDOWS_PER_DOCUMENT = 8


@dataclass(frozen=True)
class LanguageModel:
    """A network and its languages in class order; empty if there was no labelled data."""

    languages: tuple[str, ...]
    network: ByteCnn | None


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_documents: int = 8000,
    seed: int = 42,
    **network_options,
) -> LanguageModel:
    """Train on windows from at most `max_documents` distinct texts, balanced across languages.

    Sampling is hash-based, so the model does not depend on row order or partitioning. Rows with a
    null language or no letters are excluded. `network_options` are passed to `train_byte_cnn`.
    """
    labelled = docs.select(
        normalize_text(text_col), F.col(lang_col).cast("string").alias("lang")
    )
    labelled = labelled.filter("lang IS NOT NULL")

    def sample_windows(batch: pa.RecordBatch) -> Columns:
        windows, _, offsets = _split_into_windows(TextBatch(batch["text"]))
        sampled_windows = [
            doc_windows[
                :: math.ceil(len(doc_windows) / _WINDOWS_PER_DOCUMENT)
            ].tobytes()
            for doc_windows in np.split(windows, offsets[1:-1])
        ]
        return [batch["lang"], batch["draw"], sampled_windows]

    with scratch_tables(docs.sparkSession) as materialize:
        lang_counts = materialize(labelled.groupBy("lang").count())
        docs_per_lang = max_documents / max(lang_counts.count(), 1)
        # Approximate each text's rank within its language when ordered by hash.
        approx_rank = (F.xxhash64("text", F.lit(seed)) / 2.0**64 + 0.5) * F.col("count")
        ranked = join_lookups(
            labelled, Lookup.measured(lang_counts, ["lang"])
        ).withColumn("draw", approx_rank)
        sampled_docs = ranked.filter(F.col("draw") <= docs_per_lang).filter(
            F.col("text").rlike(_LETTER_PATTERN)
        )
        examples = map_text_batches(
            sampled_docs, sample_windows, "lang string, draw double, windows binary"
        )
        sample = (
            examples.distinct().orderBy("draw", "lang").limit(max_documents).toArrow()
        )
    if not sample.num_rows:
        return LanguageModel((), None)
    languages = sorted(set(sample["lang"].to_pylist()))
    class_ids = np.asarray(pc.index_in(sample["lang"], pa.array(languages)))
    window_batch = TextBatch(sample["windows"])
    labels = np.repeat(class_ids, np.diff(window_batch.offsets) // WINDOW_BYTES)
    windows = window_batch.data.reshape(-1, WINDOW_BYTES)
    network = train_byte_cnn(windows, labels, seed=seed, **network_options)
    return LanguageModel(tuple(languages), network)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Predict each row's language, returning `doc_id`, `lang_pred` and a `score` from 0 to 1.

    The score is the mean probability over all windows, weighted by byte length, so mixed-language
    texts also score lower. Ties go to the first language in code point order. Null text, text with
    no letters, or a model with no languages yields `und` with a score of 0.

    Rows are scored independently without a shuffle, including duplicates and rows with a null id.
    Empty input returns no rows. Texts are never truncated, and other columns are ignored.
    """
    class_names = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        class_ids = np.full(len(batch), len(model.languages))
        scores = np.zeros(len(batch))
        has_letters = np.asarray(
            pc.match_substring_regex(batch["text"], _LETTER_PATTERN)
        )
        if model.network and has_letters.any():
            windows, lengths, offsets = _split_into_windows(
                TextBatch(batch["text"].filter(has_letters))
            )
            weighted_probs = model.network.probabilities(windows) * lengths[:, None]
            totals = np.add.reduceat(weighted_probs, offsets[:-1])
            class_ids[has_letters] = totals.argmax(axis=1)
            scores[has_letters] = totals.max(axis=1) / totals.sum(axis=1)
        return [batch["doc_id"], class_names.take(class_ids), scores]

    output_schema = "doc_id long, lang_pred string, score double"
    return map_text_batches(
        select_id_and_text(docs, id_col, text_col), predict_batch, output_schema
    )


def _split_into_windows(texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return zero-padded byte windows, their unpadded lengths, and per-text window offsets."""
    counts = -(-np.diff(texts.offsets) // WINDOW_BYTES)
    offsets = lengths_to_offsets(counts)
    row_indices = offsets_to_row_indices(offsets)
    starts = texts.offsets[row_indices] + WINDOW_BYTES * expand_ranges(
        np.zeros_like(counts), counts
    )
    lengths = np.minimum(texts.offsets[row_indices + 1] - starts, WINDOW_BYTES)
    padded = np.pad(texts.data, (0, WINDOW_BYTES))
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_BYTES)[starts]
    return windows * (np.arange(WINDOW_BYTES) < lengths[:, None]), lengths, offsets
