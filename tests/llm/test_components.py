import random

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm.batches import split_batches_by_size, rebatch_by_group
from tallyloom.llm.components import UnionFind, connected_components
from tests.llm.support import reference_connected_components
from tests.support import make_df, collect_sorted_tuples


@pytest.mark.parametrize("seed", range(5))
def test_union_find_uses_smallest_member_as_root(seed):
    left, right = np.random.default_rng(seed).integers(300, size=(2, 200))
    union_find = UnionFind(300)
    union_find.unite(left[:120], right[:120])
    union_find.unite(left[120:], right[120:])
    expected = reference_connected_components(list(zip(left, right, strict=True)))
    assert union_find.roots.tolist() == [
        expected.get(node, node) for node in range(300)
    ]


def test_path_and_star_graphs_converge_across_tasks_in_few_rounds(spark, stored_plans):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(500)] + [(5000, n) for n in range(1000, 1400)]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(200)] * 2
    result_df = connected_components(
        make_df(spark, "a long, b long", [*edges, (7000, 7000), (None, 1)]),
        links_per_task=250,
    )
    assert dict(collect_sorted_tuples(result_df)) == reference_connected_components(
        [(a, b) for a, b in edges if a != b]
    )
    assert 4 < len(stored_plans) < 16


def test_empty_edge_list_returns_no_nodes(spark):
    assert (
        collect_sorted_tuples(
            connected_components(make_df(spark, "a long, b long", []))
        )
        == []
    )


@pytest.mark.parametrize("rows", [1, 4, 50])
def test_rebatch_splits_at_first_group_boundary_after_target_size(rows):
    keys = sorted(random.Random(rows).choices(range(25), k=120))
    batches = [
        pa.record_batch({"key": pa.array(keys[start : start + 7], pa.int64())})
        for start in range(0, 140, 7)
    ]
    tables = [
        table["key"].to_pylist() for table in rebatch_by_group(batches, "key", rows)
    ]
    assert sum(tables, []) == keys
    assert sum(len(set(table)) for table in tables) == len(set(keys))
    assert all(table.index(table[-1]) < rows for table in tables)


def test_split_batches_exceed_size_limit_by_at_most_one_row():
    texts = ["ab", None, "x" * 50, "", "cde", "fghi", "j"]
    slices = [
        batch["text"].to_pylist()
        for batch in split_batches_by_size(
            [pa.record_batch({"text": texts})], "text", 5
        )
    ]
    assert slices == [["ab", None, "x" * 50], ["", "cde"], ["fghi", "j"]]
