"""Queries that run each operator on a data directory's tables, hashing long outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.chunked_bpe import encode_documents
from featurelab.llm.corpus import join_with_bitmap_filter, load, deduplicate_by_id
from featurelab.llm.exact_dedup import find_exact_duplicates, squeeze_spaces
from featurelab.llm.jaccard_join import find_near_duplicates
from featurelab.llm.language_id import identify_languages, train_language_model
from featurelab.llm.licence_scan import scan_licences, train_licence_model
from featurelab.llm.packing import split_into_pieces, pack_best_fit
from featurelab.llm.substring_dedup import remove_repeated_passages
from featurelab.llm.token_counts import TokenLedger
from featurelab.llm.tokenizing import resolve_tokenizer_path
from featurelab.llm.top_k import quantize, search_top_k
from featurelab.llm.toxic_lexicon import learn_lexicon
from featurelab.llm.toxicity import calibrate, score_toxicity
from featurelab.sources.workspace import new_scratch_path, stage

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, excluding itself."""
    vectors = stage(quantize(load(spark, data_dir, "embeddings")))
    return search_top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents and tokens by source and language, as the first commit to a new ledger."""
    ledger = TokenLedger(spark, new_scratch_path(spark, "token-ledger"))
    ledger.commit(
        "documents",
        resolve_tokenizer_path(BYTE_TOKENIZER),
        load(spark, data_dir, "documents"),
    )
    return ledger.totals()


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalized text and flag the one to keep in each group."""
    return find_exact_duplicates(load(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining text."""
    cleaned = remove_repeated_passages(load(spark, data_dir, "documents"))
    digest = F.sha2(F.trim(squeeze_spaces(F.col("kept_text"))), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    docs = load(spark, data_dir, "documents")
    return encode_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence families and the paragraphs that declare them."""
    docs = load(spark, data_dir, "documents")
    return scan_licences(docs, train_licence_model(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at 0.8 Jaccard similarity on 5-word shingles."""
    return find_near_duplicates(load(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained without the `held_out` quarter."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(2, n_folds=4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fit without the `held_out` third's labels."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(1, n_folds=3)
    labels = load(spark, data_dir, "labels").filter(~held_out).select("doc_id", "toxic")
    labelled = join_with_bitmap_filter(docs, deduplicate_by_id(labels))
    lexicon = learn_lexicon(labelled)
    scored = score_toxicity(docs, lexicon, calibration=calibrate(labelled, lexicon))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token training sequences and return their placements."""
    docs = load(spark, data_dir, "documents")
    return pack_best_fit(
        split_into_pieces(docs, resolve_tokenizer_path(BYTE_TOKENIZER), with_ids=False)
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold
