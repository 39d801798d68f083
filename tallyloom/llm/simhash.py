"""Near-duplicate detection using SimHash fingerprints and a binary trie self-join."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, struct

from tallyloom.llm.batches import find_run_bounds, rebatch_by_group
from tallyloom.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from tallyloom.llm.documents import document_key, text_or_empty
from tallyloom.llm.tables import store
from tallyloom.operators.skew import join_dimension

FINGERPRINT_BITS = 64
SEED = 42
PAIRS_PER_STEP = 1 << 15


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    subtrie_size: int = 100_000,
) -> DataFrame:
    """Cluster near-duplicates, returning each row's `doc_id`, `fingerprint` (a long), `component_id` and `group_size`.

    Documents are linked if the Hamming distance between their fingerprints is at most `max_distance`.
    `component_id` is the smallest id in the connected component, and `group_size` is its row count. The search
    is exact: `subtrie_size` only limits how many distinct fingerprints a task has to search at once.

    Null, empty and blank texts have fingerprint zero and are clustered normally. Rows with a null id are also
    clustered, and `component_id` is null only if every id in the cluster is null. Duplicate rows are each
    returned. Other columns are ignored, and empty input gives empty output. Texts are hashed without truncation.
    """
    clusters = _assign_clusters(docs, shingle_words, max_distance, subtrie_size)
    return clusters.select("doc_id", "fingerprint", "component_id", "group_size")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    subtrie_size: int = 100_000,
) -> DataFrame:
    """Keep one row per `cluster_by_simhash` cluster, with all its columns.

    The row with the smallest id is kept, with ties broken by a hash of the text. Among rows with
    the same id and text, the choice is arbitrary.
    """
    canonical_keys = (
        _assign_clusters(docs, shingle_words, max_distance, subtrie_size)
        .filter("key = leader")
        .select("key")
        .distinct()
    )
    deduplicated = docs.select(document_key(), struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    return deduplicated.join(canonical_keys.hint("merge"), "key", "left_semi").select(
        "row.*"
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in over half of its XXH64 shingle hashes, after lowercasing A-Z."""

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def find_close_pairs(
    fingerprints: np.ndarray, bounds: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within Hamming distance `max_distance` in each segment delimited by `bounds`.

    Each segment must hold distinct unsigned values in ascending order, so they form the leaves of a binary trie
    whose nodes are index ranges. Node pairs are traversed one bit per step. Each yields four child pairs, two of
    which add a differing bit, and a pair is pruned as soon as its distance exceeds `max_distance`.
    """
    bit_prefix_sums = np.zeros((FINGERPRINT_BITS, len(fingerprints) + 1), np.int32)
    for depth in range(FINGERPRINT_BITS):
        bit_prefix_sums[depth, 1:] = np.cumsum(
            (fingerprints >> (FINGERPRINT_BITS - 1 - depth)) & 1
        )

    starts, ends = bounds[:-1], bounds[1:]
    stack = [
        (0, np.array([starts, ends, starts, ends, np.zeros_like(starts)], np.int32))
    ]
    while stack:
        depth, pairs = stack.pop()
        # Two single-leaf nodes cannot branch further, so compare all their remaining bits at once.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_match], right[is_match]
        if is_leaf_pair.all():
            continue

        a_start, a_end, b_start, b_end, distance = pairs[:, ~is_leaf_pair]
        cum_ones = bit_prefix_sums[depth]
        a_split = a_end - (cum_ones[a_end] - cum_ones[a_start])
        b_split = b_end - (cum_ones[b_end] - cum_ones[b_start])
        children = np.hstack(
            [
                [a_start, a_split, b_start, b_split, distance],
                [a_split, a_end, b_split, b_end, distance],
                [a_start, a_split, b_split, b_end, distance + 1],
                [a_split, a_end, b_start, b_split, distance + 1],
            ]
        )
        a_start, a_end, b_start, b_end, distance = children
        children = children[
            :,
            (distance <= max_distance)
            & (a_start < a_end)
            & (b_start < b_end)
            & (a_start <= b_start),
        ]
        for offset in range(0, children.shape[1], PAIRS_PER_STEP):
            stack.append((depth + 1, children[:, offset : offset + PAIRS_PER_STEP]))


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int, subtrie_size: int
) -> DataFrame:
    if not 0 <= max_distance < FINGERPRINT_BITS or shingle_words < 1:
        raise ValueError(
            f"Shingles need a word or more, and the distance must be from 0 to {FINGERPRINT_BITS - 1}."
        )
    fingerprints = store(
        docs.select(
            document_key(),
            "doc_id",
            simhash(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    subtries = _assign_subtries(
        fingerprints.select("fingerprint").distinct(), max_distance, subtrie_size
    )
    sorted_subtries = subtries.repartition("subtrie").sortWithinPartitions(
        "subtrie", "fingerprint"
    )
    edges = sorted_subtries.mapInArrow(
        partial(_link_subtries, max_distance, subtrie_size), EDGE_SCHEMA
    )

    joined = join_dimension(
        fingerprints,
        connected_components(edges).toDF("fingerprint", "group"),
        "fingerprint",
        "left",
    )
    members = store(joined.withColumn("group", coalesce("group", "fingerprint")))
    clusters = members.groupBy("group").agg(
        F.min("doc_id").alias("component_id"),
        F.min("key").alias("leader"),
        count("*").alias("group_size"),
    )
    return join_dimension(members, clusters, "group")


def _assign_subtries(
    fingerprints: DataFrame, max_distance: int, subtrie_size: int
) -> DataFrame:
    """Assign each fingerprint to several `subtrie`s so that every pair within `max_distance` shares at least one.

    By the pigeonhole principle, such a pair matches exactly on one of any `max_distance + 1` disjoint bit blocks.
    Using each block in turn as the trie prefix therefore limits the search to pairs under a common node.
    Oversized subtries are split again on blocks of the remaining bits.
    """
    df = fingerprints.selectExpr(
        "fingerprint",
        "0L AS subtrie",
        f"lpad(bin(fingerprint), {FINGERPRINT_BITS}, '0') AS rest",
    )
    remaining_bits = FINGERPRINT_BITS
    assigned_dfs = []
    while width := remaining_bits // (max_distance + 1):
        remaining_bits -= width
        df = df.selectExpr(
            "*", f"explode(sequence(1, {max_distance * width + 1}, {width})) AS block"
        ).selectExpr(
            "fingerprint",
            f"xxhash64(subtrie, block, substring(rest, block, {width})) AS subtrie",
            f"overlay(rest, '', block, {width}) AS rest",
        )
        oversized_subtries = store(
            df.groupBy("subtrie").count().filter(col("count") > subtrie_size)
        )
        if oversized_subtries.isEmpty():
            break
        assigned_dfs.append(
            join_dimension(df, oversized_subtries, "subtrie", "left_anti")
        )
        df = store(join_dimension(df, oversized_subtries, "subtrie", "left_semi"))
    return reduce(DataFrame.unionByName, [*assigned_dfs, df]).select(
        "subtrie", "fingerprint"
    )


def _link_subtries(
    max_distance: int, subtrie_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_group(batches, "subtrie", subtrie_size):
        fingerprints = table["fingerprint"].to_numpy()
        # Flipping the sign bit converts Spark's signed sort order to unsigned order and preserves Hamming distances.
        unsigned = fingerprints.view(np.uint64) ^ np.uint64(1 << (FINGERPRINT_BITS - 1))
        union_find = UnionFind(len(unsigned))
        for left, right in find_close_pairs(
            unsigned, find_run_bounds(table["subtrie"].to_numpy()), max_distance
        ):
            union_find.unite(left, right)
        yield union_find.links(fingerprints)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    # On bytes, `lower` only affects A-Z and `split` only splits on ASCII whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )
