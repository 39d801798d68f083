import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import array, explode

from tallyloom.llm.queries import near_duplicate_groups
from tallyloom.llm.simhash import (
    _assign_subtries,
    find_close_pairs,
    drop_near_duplicates,
    cluster_by_simhash,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    make_documents_df,
    replace_random_words,
    sort_rows,
    generate_text,
    reference_connected_components,
)
from tests.support import run_sql, collect_sorted_tuples

NEAR_DUPLICATE_ROWS = [
    (n, replace_random_words(generate_text("base", 300), n, n % 4))
    for n in range(100, 160)
]
SHORT_TEXT_ROWS = [
    (1, "One"),
    (2, "oNE"),
    (3, "one two"),
    (4, " one\ttwo\n"),
    (5, "É"),
    (6, "é"),
    (7, "a b c d"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    *NEAR_DUPLICATE_ROWS,
    *SHORT_TEXT_ROWS,
    *((n, generate_text(n, 40)) for n in range(200, 260)),
    (8, generate_text("long", 20_000)),
]


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows, max_distance=3):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_connected_components(
        [
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= max_distance
        ]
    )
    members = [
        (doc_id, fingerprint, roots.get(fingerprint, fingerprint))
        for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True)
    ]
    min_doc_ids = {
        root: doc_id
        for doc_id, _, root in reversed(sort_rows(members))
        if doc_id is not None
    }
    cluster_sizes = Counter(root for _, _, root in members)
    return sort_rows(
        (doc_id, fingerprint, min_doc_ids.get(root), cluster_sizes[root])
        for doc_id, fingerprint, root in members
    )


@pytest.mark.parametrize("max_distance", [0, 1, 3, 6])
def test_trie_join_matches_brute_force_within_each_subtrie(max_distance, monkeypatch):
    monkeypatch.setattr("tallyloom.llm.simhash.PAIRS_PER_STEP", 500)
    rng = np.random.default_rng(max_distance)
    flip_masks = np.bitwise_xor.reduce(
        np.uint64(1) << rng.integers(64, size=(600, 3), dtype=np.uint64), axis=1
    )
    flip_masks[::2] &= flip_masks[::2] - np.uint64(1)
    values = rng.integers(1 << 64, size=4, dtype=np.uint64).repeat(150) ^ flip_masks
    subtries = [np.unique(values[:400]), values[:1], np.unique(values[350:])]
    fingerprints = np.concatenate(subtries)
    offsets = np.cumsum([0, *map(len, subtries)])

    actual = [
        pair
        for left, right in find_close_pairs(fingerprints, offsets, max_distance)
        for pair in zip(left, right, strict=True)
    ]
    pairs = (
        pair
        for n in range(3)
        for pair in combinations(range(offsets[n], offsets[n + 1]), 2)
    )
    assert sorted(actual) == [
        (a, b)
        for a, b in pairs
        if int(fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    ("max_distance", "subtrie_size"), [(3, 100_000), (3, 22), (0, 100_000)]
)
def test_clusters_match_reference(spark, max_distance, subtrie_size):
    result = cluster_by_simhash(
        make_documents_df(spark, ROWS),
        max_distance=max_distance,
        subtrie_size=subtrie_size,
    )
    unsigned_rows = [
        (doc_id, fingerprint % (1 << 64), *rest)
        for doc_id, fingerprint, *rest in collect_sorted_tuples(result)
    ]
    assert sort_rows(unsigned_rows) == reference_groups(ROWS, max_distance)


def test_skewed_prefix_is_split_and_close_pairs_share_a_subtrie(spark):
    values = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, xxhash64(id) & 281474976710655, xxhash64(id)) AS value"
    )
    pairs = values.selectExpr(
        "value",
        "value ^ (1L << int(id % 48)) ^ (1L << int(id % 47)) ^ (1L << int(id % 43))",
    )
    subtries = (
        _assign_subtries(pairs.select(explode(array("*")).alias("fingerprint")), 3, 100)
        .toArrow()
        .to_pandas()
    )
    assert subtries.subtrie.value_counts().max() <= 100
    subtries_by_fingerprint = subtries.groupby("fingerprint").subtrie.agg(set)
    assert all(
        subtries_by_fingerprint[fingerprint] & subtries_by_fingerprint[neighbour]
        for fingerprint, neighbour in collect_sorted_tuples(pairs)
    )


def test_keeps_one_row_per_cluster(spark):
    docs = make_documents_df(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    expected = {component for _, _, component, _ in reference_groups(ROWS)}
    assert collect_sorted_tuples(deduplicated_df.select("doc_id")) == sort_rows(
        (doc_id,) for doc_id in [*expected, 9005]
    )
    assert_columns_untouched(deduplicated_df, docs)


def test_query_formats_fingerprints_as_hex(spark, tiny_dir):
    groups = reference_groups(
        collect_sorted_tuples(run_sql(tiny_dir, "SELECT doc_id, text FROM documents"))
    )
    assert collect_sorted_tuples(near_duplicate_groups(spark, tiny_dir)) == [
        (doc_id, f"{fingerprint:016x}", *rest) for doc_id, fingerprint, *rest in groups
    ]


def test_empty_input_returns_no_clusters(spark):
    assert collect_sorted_tuples(cluster_by_simhash(make_documents_df(spark, []))) == []
