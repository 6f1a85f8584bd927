"""Connected components of an edge table, without collecting whole components or adjacency lists."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.operators.joins import Lookup, join_lookups
from featurelab.sources.workspace import Materializer


def find_component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
    return nodes, nodes[parents]


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each node to the smallest node in its component, given (`node`, `root`) edges.

    Component roots have no output row. Every edge points to a smaller node, and a node's smallest
    target is its parent. Each iteration applies pointer jumping and moves a node's other edges to
    its parent, converging in roughly O(log n) iterations. Parents are computed with partial
    aggregation and attached to the edges by a skew-aware join.
    """
    edges = materialize(contract_to_stars(edges.select("node", "root")))
    while not (parents := materialize(_find_unconverged_nodes(edges))).isEmpty():
        parent_lookup = Lookup.measured(parents, ["node"])
        grandparent_lookup = Lookup(
            parents.toDF("root", "grandparent"), ["root"], parent_lookup.is_small
        )
        reparented_edge = F.struct(
            F.col("root").alias("node"), F.col("parent").alias("root")
        )
        shortcut_edge = F.struct(
            "node", F.coalesce("grandparent", "root").alias("root")
        )
        edge = (
            F.when(F.col("root") != F.col("parent"), reparented_edge)
            .otherwise(shortcut_edge)
            .alias("link")
        )
        edges = materialize(
            contract_to_stars(
                join_lookups(edges, parent_lookup, grandparent_lookup)
                .select(edge)
                .select("link.*")
            )
        )
    return edges


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Replace each batch of edges with star graphs of equal connectivity to reduce iterations.

    Partitions are sorted on both columns so task retries are deterministic. After an executor
    failure, the next stage may read rows from different attempts, and inconsistent stars would
    disconnect components.
    """

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, roots = find_component_roots(
                np.asarray(batch["node"]), np.asarray(batch["root"])
            )
            yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)

    sorted_edges = edges.hint("rebalance", "node").sortWithinPartitions("node", "root")
    return sorted_edges.mapInArrow(contract_batches, "node long, root long").distinct()


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with a `parent` and at least one other edge. A star graph has no such nodes."""
    endpoints = edges.union(edges.select("root", F.lit(None)))
    nodes = endpoints.groupBy("node").agg(
        F.min("root").alias("parent"), F.count("*").alias("n_links")
    )
    return nodes.filter("parent IS NOT NULL AND n_links > 1").drop("n_links")
