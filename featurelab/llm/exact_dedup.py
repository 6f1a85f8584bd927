"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

Grouping shuffles only hashes. Texts are shuffled only if their hash is duplicated, and are first
deduplicated map-side, so even a heavily repeated text is emitted only once per task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.corpus import deduplicate_documents, join_with_bitmap_filter
from featurelab.operators.joins import Lookup, join_lookups
from featurelab.sources.workspace import Materializer, scratch_tables, stage

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def squeeze_spaces(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalize: Callable[[Column], Column] = squeeze_spaces,
    hash_bytes: int = 16,
) -> DataFrame:
    """Group exact duplicates, returning doc_id, keep_id, group_size, kept and text_sha256.

    Texts are duplicates if they are byte-identical after `normalize`, and the smallest id in each
    group is marked as kept. The content hash is the first `hash_bytes` bytes of `text_sha256`; its
    length affects only performance.

    Null text is treated as empty. Rows with a null id are dropped, and duplicate ids keep the
    lexicographically smallest text. Empty input returns no rows. Texts are never truncated, and
    other columns are ignored.
    """
    docs = deduplicate_documents(docs, id_col, text_col)
    content = normalize(F.col("text"))
    content_hash = F.unhex(F.substring("text_sha256", 1, 2 * hash_bytes))
    with scratch_tables(docs.sparkSession) as materialize:
        digests = materialize(
            docs.select("doc_id", F.sha2(content, 256).alias("text_sha256"))
        )
        hashed = digests.withColumn("hash", content_hash)
        groups = materialize(
            _aggregate_duplicate_groups(hashed, "hash").filter("group_size > 1")
        )
        grouped = materialize(join_lookups(hashed, Lookup.measured(groups, ["hash"])))
        candidates = grouped.filter("group_size > 1").select("doc_id", "hash")
        texts = join_with_bitmap_filter(docs, candidates).select(
            "doc_id", "hash", content.alias("content")
        )
        verified = _resolve_hash_collisions(grouped, texts, materialize)
        keep_id = F.coalesce("keep_id", "doc_id")
        result = verified.select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
            "text_sha256",
        )
        return stage(result)


def _aggregate_duplicate_groups(df: DataFrame, *keys: str) -> DataFrame:
    aggregations = (F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return df.groupBy(*keys).agg(*aggregations)


def _resolve_hash_collisions(
    grouped: DataFrame, texts: DataFrame, materialize: Materializer
) -> DataFrame:
    """Regroup documents with colliding hashes by their full content."""
    distinct_counts = texts.select("hash", "content").distinct().groupBy("hash").count()
    collisions = materialize(distinct_counts.filter("count > 1"))
    if collisions.isEmpty():
        return grouped
    colliding_docs = materialize(
        texts.join(collisions, "hash", "left_semi").drop("hash")
    )
    regrouped = join_lookups(
        colliding_docs,
        Lookup.measured(
            materialize(_aggregate_duplicate_groups(colliding_docs, "content")),
            ["content"],
        ),
    )
    corrected = grouped.drop("keep_id", "group_size").join(
        regrouped.drop("content"), "doc_id"
    )
    return grouped.join(colliding_docs, "doc_id", "left_anti").unionByName(corrected)
