"""Find connected components of a graph with integer node IDs by iterative contraction."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    struct,
)

from tallylake.operators.skew import lookup
from tallylake.session import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CHUNK = 2_000_000
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def connected_components(edges: DataFrame, edge_count: int | None = None) -> DataFrame:
    """Label each ``node`` in an edge list (two bigint columns) with its component's ``root``.

    Each task runs union-find on its own edges and assigns a local root to each node. If a node
    gets several roots, those roots are connected, and the edges between them form the smaller
    graph for the next level. A node gets at most one root per chunk of edges, so even a node with
    a third of all edges does not skew the aggregation. Roots are chosen in hash order, which
    shrinks long paths by a constant factor per level.

    If ``edge_count`` is given, edges are coalesced into full chunks so fewer levels are needed.
    """
    levels = []
    while True:
        metrics = Observation()
        distinct_edges = edges.distinct()
        if edge_count is not None:
            distinct_edges = distinct_edges.coalesce(edge_count // EDGES_PER_CHUNK + 1)
        contracted = materialize(
            # Sort so a retried task builds the same chunks, and so the same roots, as before.
            distinct_edges.sortWithinPartitions(edges.columns)
            .mapInArrow(_find_local_roots, "node bigint, rank bigint, root bigint")
            .groupBy("node")
            .agg(array_sort(collect_set(struct("rank", "root")))["root"].alias("roots"))
            .observe(metrics, F.sum(F.size("roots") - 1).alias("disputed")),
            "components",
        )
        first_root = col("roots")[0]
        levels.append(contracted.select("node", first_root.alias("root")))
        if not metrics.get["disputed"]:
            break
        if edge_count is not None:
            edge_count = metrics.get["disputed"]
        other_root = explode(array_remove("roots", first_root))
        edges = contracted.select(first_root.alias("one"), other_root.alias("other"))

    labels = levels.pop()
    for level in reversed(levels):
        merged = lookup(
            level, labels.toDF("root", "merged"), ["root"], spread_by=["node"]
        )
        labels = materialize(
            merged.select("node", coalesce("merged", "root").alias("root")), "labels"
        )
    return labels


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, size = [], 0
    for batch in batches:
        chunk.append(np.stack([column.to_numpy() for column in batch.columns]))
        size += batch.num_rows
        if size >= EDGES_PER_CHUNK:
            yield _union_find(np.hstack(chunk))
            chunk, size = [], 0
    if size:
        yield _union_find(np.hstack(chunk))


def _union_find(edges: np.ndarray) -> pa.RecordBatch:
    """Link each edge's higher-ranked root to the lower one until its endpoints share a root."""
    ranks, first_indices, node_indices = np.unique(
        _mix64(edges.ravel()), return_index=True, return_inverse=True
    )
    nodes = edges.ravel()[first_indices]
    src, dst = node_indices.reshape(edges.shape)
    root = np.arange(len(nodes))
    while not np.array_equal(root[src], root[dst]):
        src_root, dst_root = root[src], root[dst]
        np.minimum.at(
            root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while not np.array_equal(root[root], root):
            root = root[root]
    return pa.record_batch({"node": nodes, "rank": ranks[root], "root": nodes[root]})


def _mix64(nodes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash that puts node IDs in pseudorandom order."""
    mixed = nodes.view(np.uint64) * _ODD_MULTIPLIER
    return ((mixed ^ (mixed >> np.uint64(32))) * _ODD_MULTIPLIER).view(np.int64)
