"""Connected components using distributed union-find."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, least, lit, xxhash64

from tallyloom.llm.tables import store
from tallyloom.operators.skew import join_dimension

EDGE_SCHEMA = "a long, b long"
ROOT_SCHEMA = "node long, root long"


class UnionFind:
    """Disjoint sets over `range(size)`. `roots` maps each element to the smallest member of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing `left[i]` and `right[i]`, vectorized over all i."""
        while len(left):
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(compressed := self.roots[self.roots], self.roots):
                self.roots = compressed

    def links(self, node_ids: np.ndarray) -> pa.RecordBatch:
        """Return a minimal edge list that preserves the sets: one edge from each non-root member to its root."""
        is_non_root = node_ids != node_ids[self.roots]
        return pa.record_batch(
            {"a": node_ids[is_non_root], "b": node_ids[self.roots[is_non_root]]}
        )


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Label each `node` that has an edge with its `component`, the smallest node id reachable from it.

    `edges` has the long columns `a` and `b`. Duplicates are allowed; self-loops and edges with a null are ignored.

    Each task runs union-find on its partition of the edges. If a node gets different roots in different tasks,
    those roots are connected, which produces a much smaller graph of roots for the next iteration.
    Edges are range-partitioned with those that share a node sorted together, so even a hot node with a third of
    all edges is spread evenly over many tasks. Even long chains shrink by a constant factor per level, until
    at most `links_per_task` edges remain and are processed in a single task.
    """
    levels = []
    while (
        num_edges := (edges := store(edges.filter("a != b"))).count()
    ) > links_per_task:
        partition_key = least(
            *(xxhash64(endpoint, lit(len(levels))) for endpoint in "ab")
        )
        partitioned_edges = edges.repartitionByRange(
            math.ceil(num_edges / links_per_task), partition_key, "a", "b"
        )
        # A node has at most one root per task.
        roots = partitioned_edges.mapInArrow(_find_local_roots, ROOT_SCHEMA).groupBy(
            "node"
        )
        level = store(
            roots.agg(
                collect_set("root").alias("roots"), F.min("root").alias("component")
            )
        )
        levels.append(level.select("node", "component"))
        edges = (
            level.filter("size(roots) > 1")
            .selectExpr("explode(roots) AS a", "component AS b")
            .distinct()
        )

    labels = store(
        edges.coalesce(1)
        .mapInArrow(_find_local_roots, ROOT_SCHEMA)
        .toDF("node", "component")
    )
    for level in reversed(levels):
        merged = join_dimension(
            level, labels.toDF("component", "merged"), "component", "left"
        )
        labels = store(
            merged.select("node", coalesce("merged", "component").alias("component"))
        )
    return labels


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, node_idx = np.unique(
            np.concatenate(endpoints, axis=1).ravel(), return_inverse=True
        )
        union_find = UnionFind(len(nodes))
        union_find.unite(*node_idx.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[union_find.roots]})
