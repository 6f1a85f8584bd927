"""Exact top-k inner-product search by term-at-a-time accumulation.

Items are hash-partitioned into shards and queries into blocks, both of bounded size, and each
(block, shard) pair is processed in one task. The task builds an inverted index of the shard,
accumulates each query term's weighted postings into a dense score array, and selects the top `k`
with a partial sort. Per-shard results are then merged per query. Nothing is broadcast or collected.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.arrays import (
    from_list_array,
    offsets_to_row_indices,
    find_run_starts,
)
from featurelab.llm.corpus import (
    ddl_to_arrow_schema,
    deduplicate_by_id,
    build_arrow_table,
)
from featurelab.session import get_shuffle_partition_count

_HITS_SCHEMA = "query_id long, vec_id long, score long"
_EXCLUDED_SCORE = np.iinfo(np.int64).min

# The number of scores that a task holds in memory at a time.
_TILE_CELLS = 2**18

Postings = dict[int, tuple[np.ndarray, np.ndarray]]


def quantize(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 1024,
) -> DataFrame:
    """Quantize dense vectors to sparse integer rows: `vec_id`, `terms` (indices) and `weights`.

    A component x becomes floor(scale * x), and zeros are not stored. Vectors that are null, or
    contain a null or non-finite component, are dropped. An empty vector has no terms.
    """
    dense_df = vectors.select(
        F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>")
    )
    valid_df = dense_df.toDF("vec_id", "x").filter(
        F.forall("x", lambda x: F.abs(x) < math.inf)
    )
    scaled_df = valid_df.select(
        "vec_id", F.transform("x", lambda x: F.floor(x * scale)).alias("x")
    )
    positions = F.transform("x", lambda x, position: F.when(x != 0, position))
    return scaled_df.select(
        "vec_id",
        F.array_compact(positions).alias("terms"),
        F.filter("x", lambda x: x != 0).alias("weights"),
    )


def search_top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    postings_per_partition: int = 2**20,
) -> DataFrame:
    """Return up to `k` top-scoring items for each query: query_id, rank, vec_id, score.

    Both inputs have `vec_id`, distinct integer `terms` and matching integer `weights`; products are
    summed in 64 bits. Items that share no term with a query score 0 and are still ranked. Ties are
    broken by ascending `vec_id`. Null arrays are treated as empty. Rows with a missing id, term or
    weight are dropped, and the rest are deduplicated by id. An empty input returns no rows. Other
    columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    queries, items = _clean_vectors(queries), _clean_vectors(items)
    n_blocks, n_shards = (
        _compute_partition_count(df, postings_per_partition) for df in (queries, items)
    )
    schema = ddl_to_arrow_schema(_HITS_SCHEMA)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not (block.num_rows and shard.num_rows):
            return schema.empty_table()
        shard = shard.sort_by("vec_id")
        item_ids = np.asarray(shard["vec_id"])
        item_index = _build_inverted_index(shard)
        queries_per_tile = max(1, _TILE_CELLS // len(item_ids))
        results = []
        for start in range(0, block.num_rows, queries_per_tile):
            tile = block.slice(start, queries_per_tile)
            query_ids = np.asarray(tile["vec_id"])
            scores = _accumulate_scores(
                _build_inverted_index(tile), item_index, (len(query_ids), len(item_ids))
            )
            if skip_own_id:
                scores[query_ids[:, None] == item_ids] = _EXCLUDED_SCORE
            rows, columns = np.nonzero(_top_k_mask(scores, k))
            hits = [query_ids[rows], item_ids[columns], scores[rows, columns]]
            results.append(build_arrow_table(hits, schema))
        return pa.concat_tables(results).combine_chunks()

    blocks = _replicate_across_grid(
        queries, own=("block", n_blocks), other=("shard", n_shards)
    )
    shards = _replicate_across_grid(
        items, own=("shard", n_shards), other=("block", n_blocks)
    )
    cogrouped = blocks.groupBy("block", "shard").cogroup(
        shards.groupBy("block", "shard")
    )
    # Spark also applies the rank limit before the shuffle, so a task emits `k` rows per query.
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = cogrouped.applyInArrow(search_shard, _HITS_SCHEMA).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    array_cols = [F.col("terms"), F.col("weights")]
    sizes = [
        F.zeroifnull(F.array_size(col))
        for col in (*array_cols, *map(F.array_compact, array_cols))
    ]
    valid_df = df.select("vec_id", *array_cols).filter(
        F.least(*sizes) == F.greatest(*sizes)
    )
    return deduplicate_by_id(valid_df, "vec_id")


def _compute_partition_count(df: DataFrame, postings_per_partition: int) -> int:
    [n_postings] = df.agg(F.sum(F.zeroifnull(F.array_size("terms")) + 1)).first()
    return math.ceil((n_postings or 1) / postings_per_partition)


def _replicate_across_grid(
    df: DataFrame, own: tuple[str, int], other: tuple[str, int]
) -> DataFrame:
    """Hash each row to one bucket on the `own` axis and replicate it across the `other` axis."""
    grid_cols = {
        own[0]: F.pmod(F.xxhash64("vec_id"), F.lit(own[1])).cast("int"),
        other[0]: F.explode(F.sequence(F.lit(0), F.lit(other[1] - 1))),
    }
    # A grid cell costs queries times items, so small shuffle partitions must not be coalesced.
    return df.withColumns(grid_cols).repartition(
        get_shuffle_partition_count(df.sparkSession), "block", "shard"
    )


def _build_inverted_index(table: pa.Table) -> Postings:
    """Map each term to the indices of the rows that contain it and their weights."""
    terms, offsets = from_list_array(table["terms"])
    order = np.argsort(terms, kind="stable")
    starts = find_run_starts(terms[order])
    row_indices = np.split(offsets_to_row_indices(offsets)[order], starts[1:])
    weights = np.split(
        from_list_array(table["weights"])[0].astype(np.int64)[order], starts[1:]
    )
    return dict(zip(terms[order[starts]].tolist(), zip(row_indices, weights)))


def _accumulate_scores(
    query_index: Postings, item_index: Postings, shape: tuple[int, int]
) -> np.ndarray:
    scores = np.zeros(shape, np.int64)
    for term in query_index.keys() & item_index.keys():
        (query_rows, query_weights), (item_rows, item_weights) = (
            query_index[term],
            item_index[term],
        )
        if 4 * len(item_rows) < shape[1]:
            scores[np.ix_(query_rows, item_rows)] += np.outer(
                query_weights, item_weights
            )
        else:
            # Scatter a long posting list into a dense vector once, then add it to whole rows.
            dense_weights = np.zeros(shape[1], np.int64)
            dense_weights[item_rows] = item_weights
            scores[query_rows] += np.outer(query_weights, dense_weights)
    return scores


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's `k` highest scores, breaking ties by lowest column index."""
    kth = max(scores.shape[1] - k, 0)
    threshold = np.partition(scores, kth, axis=1)[:, [kth]]
    above = scores > threshold
    tied = scores == threshold
    n_remaining = k - above.sum(axis=1, keepdims=True)
    return above | (
        tied & (tied.cumsum(axis=1) <= n_remaining) & (threshold != _EXCLUDED_SCORE)
    )
