"""Resolve parent-child hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, struct

from tallyloom.operators.skew import can_broadcast, join_dimension
from tallyloom.sources.scratch import materialize

# Broadcast joins need no shuffle, so chain several per iteration when the hierarchy is small.
BROADCAST_HOPS = 7


def with_ancestry(nodes: DataFrame) -> DataFrame:
    """Add each node's ancestor path. `nodes` must have a unique `id` and a `parent_id`.

    `path` holds the node's own row, then its parent's and so on. `ending` says why the path ends:
    'top', 'missing parent' or 'cycle'. Paths are extended by self-joins (pointer jumping), so the number of
    iterations is logarithmic in the depth.
    """
    paths = nodes.select(
        "id",
        array(struct(*nodes.columns)).alias("path"),
        col("parent_id").alias("next_id"),
    )
    while True:
        paths = materialize(_truncate_cycles(paths))
        if paths.filter("next_id IS NOT NULL").isEmpty():
            break
    ending = """CASE WHEN element_at(path, -1).parent_id IS NULL THEN 'top'
                     WHEN array_contains(path.id, element_at(path, -1).parent_id) THEN 'cycle'
                     ELSE 'missing parent' END"""
    return paths.selectExpr(
        *(f"path[0].{name} AS {name}" for name in nodes.columns),
        "path",
        f"{ending} AS ending",
    )


def _truncate_cycles(paths: DataFrame) -> DataFrame:
    ancestor_paths = paths.toDF("next_id", "path_above", "next_above")
    for _ in range(BROADCAST_HOPS if can_broadcast(ancestor_paths) else 1):
        paths = join_dimension(paths, ancestor_paths, "next_id", "left").selectExpr(
            "id",
            "coalesce(concat(path, path_above), path) AS path",
            "next_above AS next_id",
        )
    return paths.selectExpr(
        "id",
        "slice(path, 1, size(array_distinct(path.id))) AS path",
        "CASE WHEN NOT array_contains(path.id, next_id) THEN next_id END AS next_id",
    )
