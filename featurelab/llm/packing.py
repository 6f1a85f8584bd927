"""Best-fit packing of tokenized documents into training sequences, in bulk-synchronous steps.

Supersteps process pieces from longest to shortest. Each one range-sorts its pieces together with
the gaps (free space) of all sequences by size. In that order, the running count of gaps minus
pieces gives a depth, and a piece's best-fitting free gap is the closest preceding gap at the same
depth. Pieces competing for a gap have different depths, so ties are resolved by rank. Depths are
assigned round-robin to partitions of bounded size ("lanes"). Each lane packs its pieces into the
smallest gaps that fit, and the updated gaps carry over to the next superstep.
"""

import math
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    offsets_to_row_indices,
    to_list_array,
)
from featurelab.llm.corpus import (
    Columns,
    ddl_to_arrow_schema,
    deduplicate_documents,
    map_text_batches,
    build_arrow_table,
)
from featurelab.llm.tokenizing import BroadcastTokenizer
from featurelab.operators.ordered import running_total
from featurelab.sources.workspace import scratch_tables, stage

# One superstep per divisor; each packs the remaining pieces longer than capacity / divisor.
_LENGTH_DIVISORS = (4, 16, math.inf)

# A row with a null item represents a gap starting at `offset`.
_PLACEMENT_SCHEMA = "item long, sequence_id long, offset long"


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    eos_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split into pieces of at most `capacity` tokens.

    Returns doc_id, piece, start, length, ids_crc32 and, if `with_ids` is set, ids. Only documents
    longer than `capacity` are split, and every piece after the first is full. `start` is the token
    offset within the document, and the checksum is computed over little-endian 32-bit ids.

    Null or empty text yields only `eos_id`. Rows with a null id are dropped, and duplicate ids keep
    the minimum text. Texts are never truncated and other columns are ignored. Empty input returns
    no rows.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)

    def split_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = tokenizer.codec().encode(batch["text"])
        ids, sizes = (
            np.insert(ids, offsets[1:], eos_id).astype("<i4"),
            np.diff(offsets) + 1,
        )
        n_pieces = -(-sizes // capacity)
        rows = offsets_to_row_indices(lengths_to_offsets(n_pieces))
        piece_idx = expand_ranges(np.zeros_like(sizes), n_pieces)
        ends = sizes[rows] - (n_pieces[rows] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        bounds = lengths_to_offsets(lengths)
        checksums = [zlib.crc32(piece) for piece in np.split(ids, bounds[1:-1])]
        columns = [
            batch["doc_id"].take(rows),
            piece_idx,
            ends - lengths,
            lengths,
            checksums,
        ]
        return [*columns, to_list_array(ids, bounds)] if with_ids else columns

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    docs = deduplicate_documents(docs, id_col, text_col)
    return map_text_batches(docs, split_batch, schema + ", ids array<int>" * with_ids)


def pack_best_fit(
    pieces: DataFrame, capacity: int = 2048, lane_rows: int = 2**16
) -> DataFrame:
    """Add or replace each row's `sequence_id` and `offset` using best-fit decreasing bin packing.

    Pieces in a sequence are contiguous, with a total `length` of at most `capacity`. Duplicate rows
    are packed separately, and rows whose length is null or outside [1, `capacity`] get nulls. Each
    lane (partition) holds about `lane_rows` rows and may leave one sequence partially filled. Ties
    on length follow storage order and other columns pass through. Empty input returns no rows.
    """
    length = F.col("row.length").cast("long")
    with scratch_tables(pieces.sparkSession) as materialize:
        struct_df = pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row")
        )
        indexed_df = materialize(
            struct_df.withColumn("item", F.monotonically_increasing_id())
        )
        valid_df = indexed_df.filter(length.between(1, capacity))
        items = materialize(valid_df.select("item", length.alias("length")))
        # No two pieces longer than half the capacity fit together, so each starts a new sequence.
        max_length = capacity // 2
        large_items = items.filter(F.col("length") > max_length).withColumn(
            "sequence_id", F.col("item")
        )
        placements = large_items.select(
            "item", "sequence_id", F.lit(0).cast("long").alias("offset")
        )
        gaps = large_items.select("sequence_id", F.col("length").alias("offset"))
        for divisor in _LENGTH_DIVISORS:
            min_length = int(capacity / divisor) + 1
            step_items = items.filter(F.col("length").between(min_length, max_length))
            result_df = materialize(
                _run_packing_superstep(
                    step_items, gaps, min_length, capacity, lane_rows
                )
            )
            placements = placements.union(result_df.filter("item IS NOT NULL"))
            gaps, max_length = (
                result_df.filter("item IS NULL").drop("item"),
                min_length - 1,
            )
        return stage(
            indexed_df.join(placements, "item", "left").select(
                "row.*", "sequence_id", "offset"
            )
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces with `ids` into training rows: sequence_id, ids, doc_ids, offsets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.flatten("parts.ids").alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _run_packing_superstep(
    items: DataFrame, gaps: DataFrame, min_length: int, capacity: int, lane_rows: int
) -> DataFrame:
    """Run one superstep and return the placements of `items` along with all remaining gaps."""
    free_space = capacity - F.col("offset")
    usable_gaps = gaps.filter(free_space >= min_length).select(
        "sequence_id", free_space, F.lit(1)
    )
    rows = usable_gaps.union(items.select("item", "length", F.lit(-1))).toDF(
        "id", "size", "step"
    )
    sort_key = F.struct(-F.col("size"), -F.col("step"), "id")
    depths = running_total(rows, sort_key, "depth", F.col("step"))
    depth = F.col("depth") + (F.col("step") < 0).cast("long")
    n_lanes = max(1, math.ceil(rows.count() / lane_rows))
    lanes = depths.select(
        F.pmod(depth, F.lit(n_lanes)).cast("int").alias("lane"), *rows.columns
    )
    schema = ddl_to_arrow_schema(_PLACEMENT_SCHEMA)
    packed = (
        lanes.repartitionById(n_lanes, "lane")
        .groupBy("lane")
        .applyInArrow(
            lambda lane: build_arrow_table(_pack_lane(lane, capacity), schema),
            _PLACEMENT_SCHEMA,
        )
    )
    small_gaps = gaps.filter(free_space.between(1, min_length - 1))
    return packed.unionByName(small_gaps, allowMissingColumns=True)


def _pack_lane(lane: pa.Table, capacity: int) -> Columns:
    """Assign each piece, longest first, to the smallest gap that fits, or start a new sequence."""
    lane = lane.sort_by(
        [("size", "descending"), ("step", "descending"), ("id", "ascending")]
    )
    gap_sizes: list[int] = []
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    placements = []
    for row_id, size, step in np.column_stack(
        [lane["id"], lane["size"], lane["step"]]
    ).tolist():
        seq_id, gap = row_id, size
        if step < 0:
            gap, best_fit_idx = capacity, bisect_left(gap_sizes, size)
            if best_fit_idx < len(gap_sizes):
                gap = gap_sizes[best_fit_idx]
                seq_id = sequences_by_gap[gap].pop()
                if not sequences_by_gap[gap]:
                    del gap_sizes[best_fit_idx]
            placements.append((row_id, seq_id, capacity - gap))
            gap -= size
        if gap:
            if not sequences_by_gap[gap]:
                insort(gap_sizes, gap)
            sequences_by_gap[gap].append(seq_id)
    placements += [
        (None, seq_id, capacity - gap)
        for gap in gap_sizes
        for seq_id in sequences_by_gap[gap]
    ]
    return [pa.array(column, pa.int64()) for column in zip(*placements)]
