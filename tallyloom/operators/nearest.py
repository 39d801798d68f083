"""Multi-source shortest paths, with an iteration count that is largely independent of path length.

A plain breadth-first search would need one Spark iteration per hop. Instead, adjacent edges are first merged into
regions that fit in a task, which takes a logarithmic number of iterations. Each task then searches its regions fully
in memory, and later iterations only propagate distances across task boundaries.
"""

import math
import sys
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct

from tallyloom.operators.skew import join_dimension, join_salted, get_shuffle_partitions
from tallyloom.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINKS_PER_TASK = 500_000
UNREACHED = np.iinfo(np.int64).max


def find_nearest_sources(
    links: DataFrame, sources: DataFrame, links_per_task: int | None = None
) -> DataFrame:
    """Return each reachable `node`, its `distance` in hops, and the smallest `label` among its nearest sources.

    `links` holds undirected edges between nodes `a` and `b`; duplicates and cycles are allowed. `sources` has a `node`
    of the same type and a bigint `label`. Rows with nulls are ignored. `links_per_task` does not affect the result.
    """
    links_per_task = links_per_task or LINKS_PER_TASK
    links = materialize(links.select("a", "b").dropna())
    sources = materialize(
        _select_nearest(
            sources.dropna(subset=["node", "label"]).withColumn("distance", lit(0))
        )
    )
    num_tasks = max(
        get_shuffle_partitions(links.sparkSession),
        math.ceil(links.count() / links_per_task),
    )
    regions = _partition_graph(links, sources, links_per_task)
    task_links = materialize(
        regions.select("a", "b", pmod("region", lit(num_tasks)).alias("task"))
    )
    task_nodes = materialize(
        task_links.selectExpr("task", "explode(array(a, b)) AS node").distinct()
    )

    def search(starts: DataFrame) -> DataFrame:
        """Run the local search in each task, skipping tasks that contain no start node."""
        task_starts = materialize(
            join_dimension(task_nodes, starts.select(sources.columns), "node")
        )
        active_links = join_dimension(
            task_links, task_starts.select("task").distinct(), "task", "left_semi"
        )
        cogrouped = active_links.groupBy("task").cogroup(task_starts.groupBy("task"))
        return cogrouped.applyInArrow(_search, sources.schema)

    # A source's distance can never improve, so exclude sources from the boundary nodes.
    shared_nodes = task_nodes.groupBy("node").count().filter("count > 1").select("node")
    boundary_nodes = materialize(shared_nodes.join(sources, "node", "left_anti"))
    distances = sources.limit(0)
    frontier = sources.limit(0) if boundary_nodes.isEmpty() else sources
    while not frontier.isEmpty():
        candidates = join_dimension(
            search(frontier),
            boundary_nodes,
            "node",
            "left_semi",
            sample_from=task_nodes,
        )
        combined = distances.selectExpr(*sources.columns, "false AS is_new").union(
            candidates.withColumn("is_new", lit(True))
        )
        distances = materialize(_select_nearest(combined, "is_new"))
        frontier = distances.filter("is_new")
    return _select_nearest(
        search(sources.union(distances.select(sources.columns))).union(sources)
    )


def _select_nearest(candidates: DataFrame, *tiebreak_cols: str) -> DataFrame:
    best = F.min(
        struct(col("distance").cast("long").alias("distance"), "label", *tiebreak_cols)
    )
    return candidates.groupBy("node").agg(best.alias("best")).select("node", "best.*")


def _partition_graph(links: DataFrame, sources: DataFrame, size: int) -> DataFrame:
    """Assign each edge a `region`: a connected subgraph with at most roughly `size` edges.

    Initially, edges with the same `b` form a region. In each iteration, every region under half of `size` picks a
    pseudo-random node that it shares with another such region, and regions that pick the same node merge. On a chain,
    about two thirds of the regions remain after each iteration. Oversized groups are split by hash.
    """

    def region_id_sql(group_key: str, member_hash: str, total_weight: str) -> str:
        return (
            f"xxhash64({group_key}, pmod({member_hash}, ceil({total_weight} / {size})))"
        )

    hot_nodes = links.groupBy("b").count().filter(f"count > {size}")
    initial_region = expr(region_id_sql("b", "xxhash64(a)", "coalesce(count, 1)"))
    links = join_dimension(links, materialize(hot_nodes), "b", "left").select(
        "a", "b", initial_region.alias("region")
    )
    # Summing `share` gives a region's edge count. Source nodes are set to null because regions need not merge there.
    endpoints = links.selectExpr("region", "stack(2, a, 1L, b, 0L) AS (node, share)")
    labelled_endpoints = join_dimension(endpoints, sources, "node", "left")
    region_nodes = labelled_endpoints.selectExpr(
        "region", "IF(label IS NULL, xxhash64(node), NULL) AS node", "share"
    )

    merges = []
    region_window = Window.partitionBy("region")
    for seed in count():
        weights = (
            region_nodes.repartition("region")
            .groupBy("region", "node")
            .agg(F.sum("share").alias("share"))
        )
        mergeable = weights.withColumn("weight", F.sum("share").over(region_window))
        mergeable = mergeable.filter(f"2 * weight < {size} AND node IS NOT NULL")
        node_stats = mergeable.groupBy("node").agg(
            expr("count(*) AS regions"), expr("sum(weight) AS total")
        )
        assignments = materialize(
            join_salted(
                mergeable,
                node_stats.filter("regions > 1"),
                "node",
                sample_from=region_nodes,
            )
            .withColumn(
                "drawn",
                expr(f"min(struct(xxhash64(node, {seed}) AS lot, node, total))").over(
                    region_window
                ),
            )
            .selectExpr(
                "region",
                f"{region_id_sql('drawn.lot', 'region', 'drawn.total')} AS merged",
                "node",
                "IF(node = drawn.node, weight, 0) AS share",
            )
        )
        if assignments.isEmpty():
            break
        merges.append(assignments.filter("share > 0").select("region", "merged"))
        region_nodes = assignments.selectExpr("merged AS region", "node", "share")

    # Later merges involve fewer regions, so compose the mappings in reverse order.
    while len(merges) > 1:
        next_merge = merges.pop().toDF("merged", "later")
        merges[-1] = (
            merges[-1]
            .join(next_merge, "merged", "left")
            .selectExpr("region", "coalesce(later, merged) AS merged")
        )
    for merge in merges:
        links = links.join(merge, "region", "left").selectExpr(
            "a", "b", "coalesce(merged, region) AS region"
        )
    return links


def _search(links: pa.Table, starts: pa.Table) -> pa.Table:
    """Relax one task's edges outward from `starts` until no node's distance or label improves."""
    if not len(starts):
        return starts.select(["node", "distance", "label"])
    nodes = pa.chunked_array(
        [*links["a"].chunks, *links["b"].chunks, *starts["node"].chunks]
    ).combine_chunks()
    encoded = nodes.dictionary_encode()
    endpoints, frontier = np.split(encoded.indices.to_numpy(), [2 * len(links)])
    adjacency = np.roll(endpoints, len(links))[endpoints.argsort(kind="stable")]
    degrees = np.bincount(endpoints, minlength=len(encoded.dictionary))
    end_offsets = np.cumsum(degrees)

    # Pack distance and label rank into one integer that sorts by distance, then by label.
    labels, ranks = np.unique(starts["label"].to_numpy(), return_inverse=True)
    best = np.full(len(degrees), UNREACHED)
    np.minimum.at(best, frontier, starts["distance"].to_numpy() * len(labels) + ranks)
    while len(frontier):
        counts = degrees[frontier]
        neighbours = adjacency[
            np.repeat(end_offsets[frontier] - np.cumsum(counts), counts)
            + np.arange(counts.sum())
        ]
        candidates = np.repeat(best[frontier] + len(labels), counts)
        improved = candidates < best[neighbours]
        np.minimum.at(best, neighbours[improved], candidates[improved])
        frontier = np.unique(neighbours[improved])

    reached = np.flatnonzero(best < UNREACHED)
    distances, ranks = np.divmod(best[reached], len(labels))
    return pa.table(
        {
            "node": encoded.dictionary.take(reached),
            "distance": distances,
            "label": labels[ranks],
        }
    )
