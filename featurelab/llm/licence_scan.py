"""Licence detection: classify each paragraph by family, then confirm by template matching."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.arrays import (
    from_list_array,
    row_indices_to_offsets,
    offsets_to_row_indices,
    to_list_array,
)
from featurelab.llm.corpus import (
    Columns,
    select_id_and_text,
    map_text_batches,
    normalize_text,
)
from featurelab.llm.licence_model import (
    LicenceModel,
    LicenceTemplates,
    fit_licence_model,
)
from featurelab.llm.licence_templates import HARD_NEGATIVES, standard_templates
from featurelab.llm.shingles import TokenSets
from featurelab.llm.texts import Spans, TextBatch

UNKNOWN = "unknown"

# Sampled paragraphs with at least this template similarity are excluded from the background set.
_BORDERLINE_SIMILARITY = 0.3

_PARAGRAPHS_PER_BATCH = 8192

_FINDING_FIELDS = {
    "start": "long",
    "length": "long",
    "family": "string",
    "probability": "double",
    "similarity": "double",
}


def train_licence_model(
    docs: DataFrame,
    text_col: str = "text",
    wordings: Mapping[str, Sequence[str]] | None = None,
    max_paragraphs: int = 2000,
    seed: int = 42,
) -> LicenceModel:
    """Train the classifier on the per-family `wordings`, which default to `standard_templates`.

    Up to `max_paragraphs` paragraphs are sampled from `docs` by hash as background (non-licence)
    examples. `docs` needs no labels and may be empty.
    """
    templates = LicenceTemplates(wordings or standard_templates())

    def extract_features(batch: pa.RecordBatch) -> Columns:
        texts = TextBatch(batch["text"])
        starts, ends, _ = _split_paragraphs(texts)
        features = templates.features(texts.slices(starts, ends))
        return [texts.hashes(starts, ends).view(np.int64), to_list_array(*features)]

    texts_df = docs.select(normalize_text(text_col))
    approx_rank = (F.xxhash64("text", F.lit(seed)) / 2.0**64 + 0.5) * docs.count()
    sampled_df = texts_df.filter(approx_rank <= max_paragraphs)
    features_df = map_text_batches(
        sampled_df, extract_features, "draw long, has array<long>"
    )
    sample = features_df.distinct().orderBy("draw").limit(max_paragraphs).toArrow()
    features = TokenSets(*from_list_array(sample["has"]))
    background_rows = np.flatnonzero(
        templates.similarity(features) < _BORDERLINE_SIMILARITY
    )
    background = [
        features.tokens[slice(*features.offsets[row : row + 2])]
        for row in background_rows
    ]
    return fit_licence_model(templates, HARD_NEGATIVES, background, seed)


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_unknown: float = 0.5,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return `doc_id`, `licence`, `probability`, all confirmed `licences` and `findings` per row.

    A finding is a paragraph whose unknown-class probability is at most `max_unknown`. It holds the
    `start` and `length` in bytes, the predicted `family` and its `probability`, and the
    `similarity` to that family's closest template. A similarity of at least `min_similarity`
    confirms the finding. `licence` is the most probable confirmed family, or "unknown" with a null
    probability if there is none (e.g. for null or empty text).

    Rows are processed independently with no shuffle, including duplicates and rows with a null id.
    Texts are never truncated and other columns are ignored. Empty input returns no rows.
    """
    family_names = pa.array(model.templates.families)

    def classify(paragraphs: pa.Array, chunk_start: int) -> Columns:
        features = model.templates.features(
            paragraphs.slice(chunk_start, _PARAGRAPHS_PER_BATCH)
        )
        probs = model.probabilities(features)
        candidates = np.flatnonzero(probs[:, -1] <= max_unknown)
        families = probs[candidates, :-1].argmax(axis=1)
        candidate_features = TokenSets(
            *from_list_array(to_list_array(*features).take(candidates))
        )
        similarity = model.templates.similarity(candidate_features, families)
        return [
            chunk_start + candidates,
            families,
            probs[candidates, families],
            similarity,
        ]

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        texts = TextBatch(batch["text"])
        starts, ends, offsets = _split_paragraphs(texts)
        paragraphs = texts.slices(starts, ends)
        chunk_starts = range(0, len(starts) + 1, _PARAGRAPHS_PER_BATCH)
        chunk_results = [
            classify(paragraphs, chunk_start) for chunk_start in chunk_starts
        ]
        candidates, families, probs, similarity = map(
            np.concatenate, zip(*chunk_results)
        )
        rows = offsets_to_row_indices(offsets)[candidates]
        span = [starts[candidates] - texts.offsets[rows], (ends - starts)[candidates]]
        fields = [*span, family_names.take(families), probs, similarity]
        findings = pa.StructArray.from_arrays(fields, list(_FINDING_FIELDS))
        return [
            batch["doc_id"],
            to_list_array(findings, row_indices_to_offsets(rows, len(batch))),
        ]

    finding_schema = ", ".join(
        f"{name}: {dtype}" for name, dtype in _FINDING_FIELDS.items()
    )
    schema = f"doc_id long, findings array<struct<{finding_schema}>>"
    confirmed = F.filter("findings", lambda x: x["similarity"] >= min_similarity)
    best = F.array_max(
        F.transform(confirmed, lambda x: F.struct(x.probability, x.family))
    )
    return map_text_batches(
        select_id_and_text(docs, id_col, text_col), scan_batch, schema
    ).select(
        "doc_id",
        F.coalesce(best["family"], F.lit(UNKNOWN)).alias("licence"),
        best["probability"].alias("probability"),
        F.sort_array(F.array_distinct(confirmed["family"])).alias("licences"),
        "findings",
    )


def _split_paragraphs(texts: TextBatch) -> Spans:
    """Split at blank lines and after lines that end a sentence, keeping wrapped lines together."""
    newlines = np.flatnonzero(texts.data == ord("\n"))
    prev_idx = np.maximum(newlines - 1, 0)
    prev_idx = np.maximum(prev_idx - (texts.data[prev_idx] == ord("\r")), 0)
    in_paragraph = np.ones(len(texts.data), bool)
    in_paragraph[newlines[np.isin(texts.data[prev_idx], list(b".!?\n"))]] = False
    return texts.runs(in_paragraph)
