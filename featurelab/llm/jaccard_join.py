"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Deduplicate identical shingle sets, keeping one representative document for each.
2. Prune sets that have too many globally unique tokens to match any other set.
3. Partition the remaining sets into groups of similar sets and store each group's token union.
4. Compare each set within its own group to build provisional components.
5. Use the token unions to bound each set's overlap with the other groups, and verify only the
   candidate groups. A set probes only larger components, which avoids all-pairs comparison within
   a large cluster of near-duplicates.

Grouping affects only performance: no match is lost, however the sets are partitioned.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.arrays import lengths_to_offsets, to_list_array
from featurelab.llm.components import connected_components
from featurelab.llm.corpus import (
    Columns,
    deduplicate_documents,
    join_with_bitmap_filter,
    map_text_batches,
)
from featurelab.llm.shingles import build_shingle_sets
from featurelab.llm.token_groups import TokenGroups, min_required_overlap
from featurelab.operators.joins import Lookup, join_lookups
from featurelab.sources.workspace import Materializer, scratch_tables, stage

# Proving that a set has no match takes just over (1 - threshold) of its tokens. Sampling this
# multiple of that fraction resolves most sets; the rest enter the matrix with all their tokens.
_WITNESS_MARGIN = Fraction(3, 2)


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    group_size: int = 512,
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id` (its component's smallest `doc_id`).

    Two documents match if the Jaccard similarity of their sets from `build_shingle_sets` is at
    least `threshold`, which is converted to a fraction and compared using integer arithmetic.
    Shingles are identified by 64-bit hashes. `count_links` adds `n_links`, the number of matches
    per document; this requires comparing every candidate pair, which takes quadratic time within
    a cluster of near-duplicates.

    Null or blank text has no shingles and matches nothing. Rows with a null id are dropped, and
    duplicate ids keep the lexicographically smallest text. Empty input returns no rows. Texts are
    never truncated, and other columns are ignored.
    """
    if not (0 < threshold <= 1 and shingle_words >= 1):
        raise ValueError(
            "the threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    docs = deduplicate_documents(docs, id_col, text_col)
    with scratch_tables(docs.sparkSession) as materialize:
        with scratch_tables(docs.sparkSession) as materialize_temp:
            sketches = materialize_temp(
                _build_sketches(docs, shingle_words, min_similarity)
            )
            representatives = materialize(
                _group_identical_sets(sketches.drop("witnesses"), materialize_temp)
            )
            candidates = materialize(
                _prune_isolated_sets(sketches, representatives, min_similarity)
            )
        shingle_sets = materialize(
            _build_full_shingle_sets(
                join_with_bitmap_filter(docs, candidates), shingle_words
            )
        )
        groups = TokenGroups.build(
            shingle_sets, min_similarity, group_size, materialize
        )
        components = (
            _find_all_pairs_components(groups)
            if count_links
            else _find_component_edges(groups)
        )
        labelled = join_lookups(representatives, Lookup.measured(components, ["node"]))
        columns = [
            "doc_id",
            "n_shingles",
            F.coalesce("root", "node").alias("component_id"),
        ]
        if count_links:
            columns.append(
                (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links")
            )
        return stage(labelled.select(columns))


def _build_sketches(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute each set's size, 128-bit digest, and tokens sampled from the lowest hash range."""
    max_hash = int(min(_WITNESS_MARGIN * (1 - threshold), 1) * (2**64 - 1)) - 2**63

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        tokens, offsets = build_shingle_sets(batch["text"], shingle_words)
        digests = [
            xxhash.xxh3_128_digest(doc_tokens)
            for doc_tokens in np.split(tokens, offsets[1:-1])
        ]
        is_sampled = tokens <= max_hash
        sampled_tokens = to_list_array(
            tokens[is_sampled], lengths_to_offsets(is_sampled)[offsets]
        )
        return [batch["doc_id"], np.diff(offsets), digests, sampled_tokens]

    output_schema = "doc_id long, n_shingles long, digest binary, witnesses array<long>"
    return map_text_batches(docs, sketch_batch, output_schema)


def _group_identical_sets(sketches: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each document to its set's representative (`node`) and document count (`copies`)."""
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    representatives = by_digest.agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    )
    duplicate_lookup = Lookup.measured(
        materialize(representatives.filter("copies > 1")), ["digest"]
    )
    return join_lookups(sketches, duplicate_lookup).select(
        "doc_id",
        "n_shingles",
        F.coalesce("node", "doc_id").alias("node"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )


def _prune_isolated_sets(
    sketches: DataFrame, representatives: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep representatives that can still reach `threshold` given their unique sampled tokens."""
    duplicate_ids = representatives.filter("doc_id != node").select("doc_id")
    distinct_sketches = join_with_bitmap_filter(
        sketches.select("doc_id", "witnesses"), duplicate_ids, "left_anti"
    )
    by_token = distinct_sketches.select(
        "doc_id", F.explode("witnesses").alias("token")
    ).groupBy("token")
    unique_tokens = by_token.agg(
        F.count("*").alias("n"), F.min("doc_id").alias("doc_id")
    ).filter("n = 1")
    unique_counts = unique_tokens.groupBy("doc_id").agg(F.count("*").alias("n_private"))
    with_counts = representatives.filter("doc_id = node AND n_shingles > 0").join(
        unique_counts, "doc_id", "left"
    )
    set_size = F.col("n_shingles")
    may_match = set_size - F.zeroifnull("n_private") >= min_required_overlap(
        set_size, F.lit(0), threshold
    )
    return with_counts.filter(may_match).select("doc_id", "copies")


def _build_full_shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        return [
            batch["doc_id"],
            batch["copies"],
            to_list_array(*build_shingle_sets(batch["text"], shingle_words)),
        ]

    return map_text_batches(
        docs, shingle_batch, "doc_id long, copies long, tokens array<long>"
    )


def _find_component_edges(groups: TokenGroups) -> DataFrame:
    """Return `node` and component `root` for every set connected to one with a smaller id."""
    materialize = groups.store
    provisional = connected_components(groups.open(groups.likely_visits()), materialize)
    nodes = groups.members.select(F.col("doc_id").alias("node")).join(
        provisional, "node", "left"
    )
    labels = nodes.select(
        F.col("node").alias("doc_id"), F.coalesce("root", "node").alias("root")
    )
    size_lookup = Lookup.measured(
        materialize(provisional.groupBy("root").count()), ["root"]
    )
    # Pack (size, id) into one decimal: unlike a struct, Spark can aggregate it without sorting.
    rank = F.expr(f"CAST(zeroifnull(count) AS DECIMAL(16)) * {2**64} + root").alias(
        "rank"
    )
    extra_edges = groups.open(
        groups.qualifying_visits(
            join_lookups(labels, size_lookup).select("doc_id", rank)
        )
    )
    return connected_components(
        provisional.union(extra_edges.drop("n_links")), materialize
    )


def _find_all_pairs_components(groups: TokenGroups) -> DataFrame:
    """Return `node`, `root` and `n_links` per matched set; `root` is null for component roots."""
    group_ranks = groups.members.select("doc_id", F.col("group").alias("rank"))
    edges = groups.store(
        groups.open(groups.own_visits().union(groups.qualifying_visits(group_ranks)))
    )
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return groups.store(
        degrees.join(connected_components(edges, groups.store), "node", "left")
    )
