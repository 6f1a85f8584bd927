"""Lexicon of abusive terms, built from a word list or learned from all labelled documents."""

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.arrays import hash_ngrams, offsets_to_row_indices
from featurelab.llm.corpus import Columns, map_text_batches, normalize_text
from featurelab.llm.levenshtein import MAX_TERM_LENGTH, MAX_EDITS, LexiconTrie
from featurelab.llm.texts import TextBatch
from featurelab.sources.workspace import scratch_tables

# Maximum hit weight at each edit distance, kept below 1 so that context can still affect the score.
_MAX_WEIGHTS = (0.95, 0.85, 0.75)

# A word's context n-gram (the `phrasing` column) includes this many neighbours on each side.
_NEIGHBOURS = 1


class Lexicon(NamedTuple):
    """Lower-case terms, hit weights by term and edit distance, and a fuzzy-match allowlist."""

    terms: list[str]
    weights: np.ndarray
    harmless: list[str]

    @classmethod
    def of(cls, terms: Iterable[str], harmless: Iterable[str] = ()) -> "Lexicon":
        """Build a lexicon from word lists, giving every term the maximum weight."""
        terms, harmless = (
            sorted({word.lower() for word in words}) for words in (terms, harmless)
        )
        return cls(terms, np.tile(_MAX_WEIGHTS, (len(terms), 1)), harmless)


def learn_lexicon(
    labelled_df: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    min_occurrences: int = 3,
    min_precision: float = 0.75,
    max_false_discovery_rate: float = 0.1,
    max_terms: int = 10_000,
    max_harmless: int = 100_000,
) -> Lexicon:
    """Learn the words that indicate label 1, using counts over all labelled rows.

    A term needs at least `min_occurrences` in toxic documents, making up at least `min_precision`
    of all its occurrences. Among words with the same counts, the fraction expected by chance must
    not exceed `max_false_discovery_rate`. Duplicates and near-duplicates of a toxic document count
    roughly once. A misspelling is down-weighted when harmless words are at the same edit distance
    from its term. The lexicon keeps the `max_terms` terms with the highest toxic counts and the
    `max_harmless` most frequent harmless fuzzy matches. Null labels and texts are ignored, and the
    lexicon is empty unless both labels are present.
    """
    docs = labelled_df.select(
        normalize_text(text_col), (F.col(label_col).cast("int") == 1).alias("is_toxic")
    )
    with scratch_tables(labelled_df.sparkSession) as materialize:
        word_counts = materialize(
            _count_word_occurrences(docs.filter("is_toxic IS NOT NULL"))
        )
        n_toxic, n_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
        if not (n_toxic and n_clean):
            return Lexicon.of([])
        candidates_df = _select_toxic_words(
            word_counts, n_toxic / (n_toxic + n_clean), min_precision
        )
        is_significant = (F.col("toxic") >= min_occurrences) & (
            F.col("false_share") <= max_false_discovery_rate
        )
        eligible_df = candidates_df.filter(
            is_significant & (F.length("text") <= MAX_TERM_LENGTH)
        )
        top_rows = (
            eligible_df.orderBy(F.desc("toxic"), "text").limit(max_terms).collect()
        )
        terms = [row.text for row in top_rows]
        fuzzy_matches = materialize(
            _find_fuzzy_matches(word_counts, LexiconTrie(terms))
        )
        is_harmless = F.col("clean") >= F.col("toxic")
        match_counts = fuzzy_matches.groupBy("term", "distance").agg(
            F.count_if(is_harmless), F.count("*")
        )
        harmless_df = (
            fuzzy_matches.filter(is_harmless)
            .orderBy(F.desc("clean"), "text")
            .limit(max_harmless)
        )
        weights = np.outer([row.precision for row in top_rows], _MAX_WEIGHTS)
        for term, distance, n_harmless, n_words in match_counts.limit(
            MAX_EDITS * max_terms
        ).collect():
            weights[term, distance] *= 1 - n_harmless / (n_words + 1)
        return Lexicon(terms, weights, harmless_df.toArrow()["text"].to_pylist())


def _count_word_occurrences(docs: DataFrame) -> DataFrame:
    """Count the `clean` documents and independent `toxic` occurrences of each word (`text`).

    Toxic occurrences are independent if they differ both in their context n-gram and in their
    document's MinHash (the `family` column), which near-duplicates usually share.
    """

    def extract_occurrences(batch: pa.RecordBatch) -> Columns:
        texts = TextBatch(pc.utf8_lower(batch["text"]))
        starts, ends, offsets = texts.bare_words()
        encoded = texts.slices(starts, ends).dictionary_encode()
        doc_indices = offsets_to_row_indices(offsets)
        codes = np.asarray(encoded.indices)
        _, first_indices = np.unique(
            doc_indices * len(encoded.dictionary) + codes, return_index=True
        )
        padded_hashes = np.insert(
            texts.hashes(starts, ends), np.repeat(offsets, _NEIGHBOURS), 0
        )
        ngram_hashes = hash_ngrams(padded_hashes, 2 * _NEIGHBOURS + 1).view(np.int64)
        context_hashes = ngram_hashes[
            np.arange(len(doc_indices)) + _NEIGHBOURS * doc_indices
        ]
        min_hashes = np.full(len(batch), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, doc_indices, context_hashes)
        is_toxic = np.asarray(batch["is_toxic"])[doc_indices[first_indices]]
        toxic_indices = first_indices[is_toxic]
        clean_codes, clean_counts = np.unique(
            codes[first_indices[~is_toxic]], return_counts=True
        )
        return [
            encoded.dictionary.take(
                np.concatenate([codes[toxic_indices], clean_codes])
            ),
            np.pad(min_hashes[doc_indices[toxic_indices]], (0, len(clean_codes))),
            np.pad(context_hashes[toxic_indices], (0, len(clean_codes))),
            np.pad(clean_counts, (len(toxic_indices), 0)),
        ]

    occurrences = map_text_batches(
        docs, extract_occurrences, "text string, family long, phrasing long, clean long"
    )
    occurrences = occurrences.filter(F.length("text") <= MAX_TERM_LENGTH + MAX_EDITS)
    clean_sum = F.sum("clean").alias("clean")
    counts = occurrences.groupBy("text", "family", "phrasing").agg(
        F.count("*").alias("n"), clean_sum
    )
    most_frequent_context = F.max_by(
        "phrasing", F.col("n") + F.col("phrasing") / 2.0**65
    ).alias("phrasing")
    by_min_hash = counts.groupBy("text", "family").agg(most_frequent_context, clean_sum)
    by_context = by_min_hash.groupBy("text", "phrasing").agg(clean_sum)
    return by_context.groupBy("text").agg(
        F.count_if(F.col("clean") == 0).alias("toxic"), clean_sum
    )


def _select_toxic_words(
    word_counts: DataFrame, toxic_rate: float, min_precision: float
) -> DataFrame:
    """Return mostly toxic words with smoothed `precision` and false discovery rate (`false_share`)."""
    toxic, clean = F.col("toxic"), F.col("clean")
    word_counts = word_counts.withColumn("uses", toxic + clean)
    candidates_df = word_counts.filter(
        toxic >= max(min_precision, toxic_rate) * F.col("uses")
    )
    # Chernoff bound on a word that is independent of the label having this many toxic occurrences.
    log_prob_bound = sum(
        count * (math.log(rate) - F.log(F.greatest(count, F.lit(1)) / F.col("uses")))
        for count, rate in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    frequency_counts = word_counts.groupBy("uses").agg(
        F.count("*").alias("n_as_common")
    )
    candidate_counts = (
        candidates_df.groupBy("toxic", "clean", "uses")
        .count()
        .join(frequency_counts, "uses")
    )
    false_discovery_rate = F.col("n_as_common") * F.exp(log_prob_bound) / F.col("count")
    fdr_df = candidate_counts.select(
        "toxic", "clean", false_discovery_rate.alias("false_share")
    )
    precision = (toxic + 0.5) / (F.col("uses") + 1)
    return candidates_df.join(fdr_df, ["toxic", "clean"]).withColumn(
        "precision", precision
    )


def _find_fuzzy_matches(word_counts: DataFrame, trie: LexiconTrie) -> DataFrame:
    def match_batch(batch: pa.RecordBatch) -> Columns:
        return [
            batch["text"],
            batch["toxic"],
            batch["clean"],
            *trie.nearest(batch["text"]),
        ]

    schema = "text string, toxic long, clean long, term int, distance int"
    return map_text_batches(word_counts, match_batch, schema).filter("distance > 0")
