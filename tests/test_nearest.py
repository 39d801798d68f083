"""Tests for the nearest-source search against a reference breadth-first search."""

import random

import pytest

from tallyloom.operators import nearest
from tallyloom.operators.nearest import find_nearest_sources
from tallyloom.plans.web import user_cookie_bridge_job
from tests.support import make_df, collect_sorted_tuples, write_tables

LINKS = "a int, b int"
SOURCES = "node int, label bigint"


def reference_bfs(edges, sources):
    visited = {}
    candidates = [(node, 0, label) for node, label in sources]
    while candidates:
        frontier = {}
        for node, distance, label in sorted(candidates):
            if node not in visited:
                frontier[node] = visited[node] = (distance, label)
        out_edges = [
            edge for a, b in edges for edge in ((a, b), (b, a)) if edge[0] in frontier
        ]
        candidates = [
            (dst, frontier[src][0] + 1, frontier[src][1]) for src, dst in out_edges
        ]
    return sorted((node, *best) for node, best in visited.items())


@pytest.mark.parametrize("links_per_task", [None, 20])
def test_distances_and_tie_breaks_match_bfs_regardless_of_partitioning(
    spark, links_per_task
):
    rng = random.Random(1)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(190)] + [
        (n, 7) for n in range(100, 170)
    ]
    sources = [(rng.randrange(220), rng.randrange(-5, 50)) for _ in range(14)] + [
        (3, 9),
        (3, 8),
        (999, 1),
    ]
    dirty_edges = [*edges, *edges[:9], (None, 1)]
    dirty_sources = [*sources, (None, 1), (5, None)]
    result_df = find_nearest_sources(
        make_df(spark, LINKS, dirty_edges),
        make_df(spark, SOURCES, dirty_sources),
        links_per_task,
    )
    assert collect_sorted_tuples(result_df) == reference_bfs(edges, sources)


def test_high_degree_node_is_split_across_partitions(spark):
    edges_df = spark.range(1, 3000).selectExpr(
        "int(IF(id % 2 = 0, 0, id)) AS a", "int(IF(id % 2 = 0, id, 0)) AS b"
    )
    partitioned_df = nearest._partition_graph(
        edges_df, make_df(spark, SOURCES, []), 100
    )
    assert (
        max(
            count
            for _, count in collect_sorted_tuples(
                partitioned_df.groupBy("region").count()
            )
        )
        < 150
    )


def test_long_cookie_chain_resolves_in_bounded_passes(
    spark, tmp_path, monkeypatch, stored_plans
):
    monkeypatch.setattr(nearest, "LINKS_PER_TASK", 1000)
    events = [
        (f"v{n}", f"c{n + step}", 1, 1, step, "2020-01-01")
        for n in range(1000)
        for step in (0, 1)
    ]
    data_dir = write_tables(
        tmp_path, web_events=events, web_users=[(7, "c0", "2020-01-01")]
    )
    bridge_df = user_cookie_bridge_job(spark, data_dir).drop("visits")
    assert collect_sorted_tuples(bridge_df) == sorted(
        (f"c{n}", 7, n) for n in range(1001)
    )
    assert len(stored_plans) < 48
