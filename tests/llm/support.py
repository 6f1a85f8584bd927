"""Synthetic test corpora and pure-Python reference implementations of the operators."""

import hashlib
import random
import re
from collections import Counter
from functools import cache
from itertools import combinations
from pathlib import Path

import duckdb
from tokenizers import Tokenizer

from featurelab.llm.corpus import TABLES
from featurelab.llm.tokenizing import resolve_tokenizer_path
from tests.support import make_df, collect_records

# Synthetic edge cases: unusual whitespace, scripts, combining marks and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two",
    "one  two\n",
    "it's we'll 'tis  'd, x.'s a.,b",
    "no break   wide  　\n thin\u0085 x",
    "é ́a İstanbul ΟΔΟΣ ß ﬁ",
    "汉字没有空格" * 40,
    "🙂🙂 a🙂b 12345 1.5",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> " * 12,
    "nul\x00byte \x1c\x1f x",
    "x" * 3000,
    " " * 700 + "far" + "\n" * 700,
]

# Column names that the operators also use internally for intermediate results.
CONFLICTING_COLUMN_NAMES = (
    "count hash word bits shard digest node root group tokens score item row place key ids n_words"
).split()


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame of `doc_id`, `text` and columns with conflicting names."""
    ddl = "doc_id long, text string, " + ", ".join(
        f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES
    )
    return make_df(spark, ddl, [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows])


def with_edge_case_rows(texts):
    """Assign IDs to the texts and return the rows with the expected ID-to-text mapping.

    The rows also include an exact duplicate, a duplicate ID whose text sorts later, and a null ID.
    """
    rows = list(enumerate(texts, start=-3))
    return [*rows, rows[-1], (rows[-2][0], "\U0010ffff"), (None, texts[-1])], dict(rows)


def collect_by_id(df):
    rows = collect_records(df)
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows), "an id is repeated"
    return rows_by_id


def make_random_words(rng, n_words, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = make_random_words(
            rng, rng.randrange(1, 3)
        )
    return words


def make_near_duplicate_corpus(seed=1, n_families=25):
    """Generate a corpus for deduplication tests.

    Includes exact duplicates, edit chains, shared passages, periodic text and one large
    near-duplicate cluster.
    """
    rng = random.Random(seed)
    boilerplate = make_random_words(rng, 60)
    cluster_base = make_random_words(rng, 120)
    texts = [
        apply_random_edits(rng, cluster_base, rng.randrange(5)) for _ in range(150)
    ]
    for _ in range(n_families):
        words = make_random_words(
            rng, rng.choice([3, 8, 34, 35, 36, 90, 400])
        ) + boilerplate * (rng.random() < 0.4)
        for _ in range(rng.randrange(1, 7)):
            texts.append(words)
            words = apply_random_edits(rng, words, rng.randrange(4))
    texts += [
        ["a"] * 35,
        ["b"] * 36,
        ["c", "d", "e"] * 200,
        make_random_words(rng, 40) * 2,
        boilerplate[:34],
    ]
    texts += [make_random_words(rng, 300, vocabulary=2) for _ in range(3)]
    texts += [
        long_doc := make_random_words(rng, 30_000),
        apply_random_edits(rng, long_doc, 40),
    ]
    corpus = [
        rng.choice([" ", " ", "\n", " \t"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS
    rng.shuffle(corpus)
    return [*corpus, "last but one", "the last"]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_span_dedup(texts, window):
    """Return (word, is_kept) pairs for each document ID after removing duplicate spans."""
    words_by_id = {doc_id: words_of(text) for doc_id, text in texts.items()}
    ngrams_by_id = {
        doc_id: [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for doc_id, words in words_by_id.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_id.values() for ngram in ngrams)
    result = {}
    for doc_id, words in words_by_id.items():
        starts = [
            start
            for start, ngram in enumerate(ngrams_by_id[doc_id])
            if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        result[doc_id] = [
            (word, pos not in removed_positions) for pos, word in enumerate(words)
        ]
    return result


def reference_jaccard_components(texts, shingle_words=5, threshold_pct=80):
    """Return (shingle count, connected component, degree) for each document ID."""
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }
    components, degrees = {doc_id: doc_id for doc_id in shingles}, Counter()
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees.update([a, b])
            low, high = sorted([components[a], components[b]])
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingles
    }


@cache
def library_tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name, text):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def run_corpus_sql(data_dir, statement):
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        return conn.sql(statement).to_arrow_table()
