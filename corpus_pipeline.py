"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the
last return the `documents` schema; extra input columns are dropped. Every stage drops rows with
a null id, deduplicates by id (keeping the minimum text), treats null text as empty, and returns
an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.corpus import (
    TABLES,
    join_with_bitmap_filter,
    load,
    deduplicate_by_id,
)
from featurelab.llm.exact_dedup import find_exact_duplicates
from featurelab.llm.jaccard_join import find_near_duplicates
from featurelab.llm.language_id import identify_languages, train_language_model
from featurelab.llm.packing import split_into_pieces, pack_best_fit
from featurelab.llm.queries import BYTE_TOKENIZER
from featurelab.llm.substring_dedup import remove_repeated_passages
from featurelab.llm.tokenizing import resolve_tokenizer_path
from featurelab.session import build_session
from featurelab.sources.workspace import scratch_tables, stage

# An even mix of two languages still scores about 0.5; this rejects text with no dominant language.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low language score, using a model trained on `lang`.

    If no document has a language label, no model can be trained and all documents are kept.
    """
    docs = _normalize_documents(docs)
    model = train_language_model(docs)
    if not model.languages:
        return docs
    low_score_docs = identify_languages(docs, model).filter(
        F.col("score") < MIN_LANGUAGE_SCORE
    )
    return _exclude_documents(docs, low_score_docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences; keep the smallest id."""
    docs = _normalize_documents(docs)
    return _exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each connected component."""
    docs = _normalize_documents(docs)
    return _exclude_documents(
        docs, find_near_duplicates(docs).filter("doc_id != component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, update `n_chars`, and drop documents with all words removed."""
    docs = _normalize_documents(docs)
    changed_docs = remove_repeated_passages(docs).filter("n_removed > 0")
    is_emptied = (F.col("n_removed") == F.col("n_words")).alias("emptied")
    joined = join_with_bitmap_filter(
        docs, stage(changed_docs.select("doc_id", "kept_text", is_emptied)), "left"
    )
    updates = {
        "text": F.coalesce("kept_text", "text"),
        "n_chars": F.coalesce(F.length("kept_text"), "n_chars"),
    }
    return (
        joined.filter("emptied IS NOT TRUE").withColumns(updates).select(*docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into sequences of at most 2048 tokens."""
    return pack_best_fit(
        split_into_pieces(docs, resolve_tokenizer_path(BYTE_TOKENIZER), with_ids=False)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    *filter_stages, (_, pack) = STAGES
    docs = load(spark, sf_dir, "documents")
    with scratch_tables(spark) as materialize:
        for _, run_stage in filter_stages:
            docs = materialize(run_stage(spark, docs, sf_dir))
        return stage(pack(spark, docs, sf_dir))


def _normalize_documents(docs: DataFrame) -> DataFrame:
    """Cast to the `documents` schema, filling missing columns with null, and deduplicate by id."""
    schema = TABLES["documents"]
    docs = docs.select(
        "*", *[F.lit(None).alias(n) for n in schema.names if n not in docs.columns]
    )
    return deduplicate_by_id(
        docs.select([F.col(field.name).cast(field.dataType) for field in schema])
    )


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return join_with_bitmap_filter(docs, stage(rejected.select("doc_id")), "left_anti")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="a folder with documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
