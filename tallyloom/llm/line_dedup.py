"""Exact and near-duplicate line deduplication across a corpus."""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    get,
    length,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
)

from tallyloom.llm.batches import (
    split_batches_by_size,
    find_run_bounds,
    concat_ranges,
    rebatch_by_group,
)
from tallyloom.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from tallyloom.llm.documents import (
    WORD_PATTERN,
    document_key,
    join_findings,
    evaluate_once,
)
from tallyloom.llm.minhash import LineSimilarity
from tallyloom.llm.prefix_filter import group_by_rare_shingles
from tallyloom.llm.tables import store
from tallyloom.operators.skew import join_dimension, get_shuffle_partitions

ENTRIES_PER_PART = 1 << 19
ENTRIES_PER_BATCH = 1 << 18
PACKS_PER_BATCH = 1 << 10
PACKED_ENTRIES_SCHEMA = "part long, buckets binary, nodes binary"
# Added to each line's length to bound the number of pairwise comparisons in a block of very short lines.
LINE_OVERHEAD = 2048


def drop_repeated_lines(
    docs: DataFrame,
    similarity: LineSimilarity | None = None,
    block_size: int = 1 << 19,
    count_as: str | None = None,
    keep_if: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Deduplicate the lines in `text` across all documents, keeping the first line of each duplicate cluster.

    Text is split on line feeds and compared without normalization. Identical lines belong to the same cluster,
    as do lines that share a MinHash band and pass the exact Jaccard check. Clustering is transitive.
    The first line is chosen by `doc_id` (ascending, nulls last), then by position in the text. Lines with no
    words are always kept. `block_size` only limits how many characters a task compares at once.

    `n_chars` is recomputed if present, and `count_as` names an output column for the number of removed lines.
    If `keep_if` is given, a document that lost lines is kept only if its remaining text satisfies that predicate.

    Null text stays null, and a document that loses every line gets an empty string. Rows with the same id and
    text are treated as one document and get the same result. Other columns pass through regardless of their
    names, empty input gives empty output, and lines are never truncated for comparison.
    """
    similarity = similarity or LineSimilarity()
    # Compute the key in a separate select from the explode, or the text would be rehashed for every line.
    keyed = docs.select(document_key(), "text")
    exploded = keyed.select(
        "key", posexplode(split("text", "\n")).alias("number", "line")
    )
    lines_with_words = exploded.filter(col("line").rlike(WORD_PATTERN))
    distinct_lines = lines_with_words.groupBy("line").agg(
        expr("min(struct(key, number)) AS first")
    )
    lines = store(distinct_lines.withColumn("node", monotonically_increasing_id()))

    node_buckets = (
        _find_shared_buckets(lines, similarity)
        .groupBy("node")
        .agg(collect_list("bucket").alias("buckets"))
    )
    candidates = store(lines.join(store(node_buckets).hint("merge"), "node"))
    clusters = _cluster_similar_lines(candidates, similarity, block_size).hint("merge")

    representatives = (
        candidates.join(clusters, "node")
        .groupBy("component")
        .agg(F.min("first").alias("first"))
    )
    retained = (
        lines.join(clusters, "node", "left_anti")
        .select("first.*")
        .union(representatives.select("first.*"))
    )
    retained_by_doc = store(
        retained.groupBy("key").agg(collect_list("number").alias("numbers"))
    )
    return _rewrite_documents(docs, retained_by_doc, count_as, keep_if)


def _find_shared_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the (`bucket`, `node`) entries of every LSH bucket that contains at least two lines.

    Each line has many entries and nearly all buckets are singletons, so entries are shuffled as packed arrays,
    one per bucket partition, instead of as individual rows. When there are so many partitions that the arrays
    would be tiny, the shuffle runs in several stages with progressively finer partitioning.
    """
    num_tasks = get_shuffle_partitions(lines.sparkSession)
    num_parts = max(
        num_tasks, math.ceil(lines.count() * similarity.bands / ENTRIES_PER_PART)
    )
    num_shuffles = max(math.ceil(math.log(num_parts, PACKS_PER_BATCH)), 1)
    fanout = math.ceil(num_parts ** (1 / num_shuffles))
    texts = lines.selectExpr("node", "make_valid_utf8(line) AS line")
    packs = texts.mapInArrow(
        partial(_pack_entries, similarity, fanout), PACKED_ENTRIES_SCHEMA
    )
    for stage_parts in (fanout**stage for stage in range(1, num_shuffles)):
        salt = spark_partition_id() % math.ceil(num_tasks / stage_parts)
        salted = packs.withColumn("share", salt).repartition("part", "share")
        # Sort on all columns so that a retried task builds the same batches and routes each entry the same way.
        packs = salted.sortWithinPartitions(*packs.columns).mapInArrow(
            partial(_repack, stage_parts * fanout), PACKED_ENTRIES_SCHEMA
        )
    return packs.groupBy("part").applyInArrow(_unpack_shared, "bucket long, node long")


def _cluster_similar_lines(
    suspects: DataFrame, similarity: LineSimilarity, block_size: int
) -> DataFrame:
    """Return the connected components of lines that share a bucket and are similar.

    An oversized bucket is split into blocks that all include the same pivot line. If the bucket is one large
    cluster of near-duplicates, this connects nearly all of it, and the few remaining lines then probe every block.
    If many lines remain, as with lines from a common template, they are regrouped by their rarest shingles.
    """
    sized = suspects.selectExpr(
        "node", f"length(line) + {LINE_OVERHEAD} AS size", "buckets"
    )
    members = sized.selectExpr(
        "node", "size", "true AS central", "explode(buckets) AS bucket"
    )
    blocks, oversized = _split_into_blocks(members, block_size)
    clusters = connected_components(_verify(blocks, suspects, similarity))
    if oversized is None:
        return clusters

    oversized = _with_probe_flags(oversized, clusters, block_size)
    edges = _verify(
        _build_probe_blocks(oversized.filter("parties = 1")), suspects, similarity
    ).union(clusters)
    unresolved = oversized.filter("parties > 1")
    if unresolved.isEmpty():
        return connected_components(edges)

    lines = suspects.join(
        unresolved.select("node").distinct().hint("merge"), "node", "left_semi"
    )
    regrouped = store(
        group_by_rare_shingles(lines, similarity).join(
            sized.drop("buckets").hint("merge"), "node"
        )
    )
    blocks, oversized = _split_into_blocks(regrouped, block_size)
    clusters = connected_components(
        edges.union(_verify(blocks, suspects, similarity, check_bands=True))
    )
    if oversized is None:
        return clusters
    probe_blocks = _build_probe_blocks(
        _with_probe_flags(oversized, clusters, block_size)
    )
    return connected_components(
        _verify(probe_blocks, suspects, similarity, check_bands=True).union(clusters)
    )


def _split_into_blocks(
    members: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the `nodes` of each block, and the members of multi-block buckets (None if there are none)."""
    block_count = ceil(F.sum("size") / block_size).alias("blocks")
    bucket_stats = members.groupBy("bucket").agg(
        block_count, expr("min(node) FILTER (WHERE central) AS pivot")
    )
    oversized = store(bucket_stats.filter("blocks > 1"))
    assigned = join_dimension(members, oversized, "bucket", "left")
    assigned = assigned.withColumn(
        "block", expr("pmod(xxhash64(node), coalesce(blocks, 1))")
    )
    nodes = array_union(collect_list("node"), collect_set("pivot")).alias("nodes")
    return assigned.groupBy("bucket", "block").agg(nodes), (
        None if oversized.isEmpty() else assigned.filter("blocks > 1")
    )


def _with_probe_flags(
    members: DataFrame, clusters: DataFrame, block_size: int
) -> DataFrame:
    """Flag the lines that must still probe their whole bucket (`visitor`) and count the probe batches (`parties`).

    Every undiscovered edge has an endpoint outside the bucket's largest cluster and an endpoint that is central.
    Probing with either set of lines is enough, so the smaller is used. Single-cluster buckets are dropped.
    """
    members = store(
        members.join(clusters, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    cluster_sizes = members.groupBy("bucket", "component").agg(
        expr("sum(size) AS size"), expr("sum(IF(central, size, 0)) AS centre")
    )
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        expr("max(struct(size, component)).component AS largest"),
        expr("sum(size) - max(size) AS outside"),
        expr("sum(centre) AS centre"),
    )
    return store(
        join_dimension(
            members, bucket_stats.filter("outside > 0"), "bucket"
        ).selectExpr(
            *("bucket", "blocks", "block", "node"),
            "IF(centre < outside, central, component != largest) AS visitor",
            f"ceil(least(centre, outside) / {block_size}) AS parties",
        )
    )


def _build_probe_blocks(members: DataFrame) -> DataFrame:
    """Combine the `nodes` of each block with each batch of probe lines from the same bucket."""
    probes = (
        members.filter("visitor")
        .groupBy("bucket", "blocks", expr("pmod(xxhash64(node), parties)"))
        .agg(collect_list("node").alias("visitors"))
        .selectExpr("bucket", "visitors", "explode(sequence(0, blocks - 1)) AS block")
    )
    blocks = members.groupBy("bucket", "block").agg(collect_list("node").alias("nodes"))
    return blocks.join(probes.hint("merge"), ["bucket", "block"]).selectExpr(
        "array_union(nodes, visitors) AS nodes"
    )


def _verify(
    blocks: DataFrame,
    suspects: DataFrame,
    similarity: LineSimilarity,
    check_bands: bool = False,
) -> DataFrame:
    """Return edges connecting similar lines within each block of `nodes`. Blocks repeated across bands are checked once.

    For blocks not built from LSH buckets, `check_bands` also requires a shared band, so block size cannot affect results.
    """
    distinct_blocks = (
        blocks.filter("size(nodes) > 1")
        .selectExpr("sort_array(nodes) AS nodes")
        .distinct()
    )
    members = distinct_blocks.selectExpr(
        "xxhash64(nodes) AS block", "explode(nodes) AS node"
    ).hint("merge")
    texts = members.join(suspects, "node").selectExpr(
        "block", "node", "make_valid_utf8(line) AS line"
    )
    find_edges = partial(_link_blocks, similarity, check_bands)
    return (
        texts.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(find_edges, EDGE_SCHEMA)
    )


def _rewrite_documents(
    docs: DataFrame, retained: DataFrame, count_as: str | None, keep_if: Callable | None
) -> DataFrame:
    def filter_lines(lines: Column) -> Column:
        wordless = array_compact(
            transform(lines, lambda line, index: when(~line.rlike(WORD_PATTERN), index))
        )
        indices = sort_array(concat(coalesce("numbers", array()), wordless))
        remaining = transform(indices, lambda index: get(lines, index))
        return struct(remaining.alias("lines"), size(lines).alias("before"))

    def should_keep(result: Column) -> Column:
        return when(
            size(result["lines"]) < result["before"],
            keep_if(array_join(result["lines"], "\n")),
        ).otherwise(True)

    df = join_findings(docs, retained, "left")
    result = evaluate_once(split("row.text", "\n"), filter_lines)
    df = (df.filter(evaluate_once(result, should_keep)) if keep_if else df).select(
        "row", result.alias("cut")
    )
    text = array_join("cut.lines", "\n")
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length(text).cast("long"))
    if count_as:
        row = row.withField(
            count_as, expr("bigint(coalesce(cut.before - size(cut.lines), 0))")
        )
    return df.select(row.alias("row")).select("row.*")


def _pack_entries(
    similarity: LineSimilarity, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        chunks = split_batches_by_size([batch], "line", 128 << 10)
        buckets = np.concatenate(
            [similarity.buckets(chunk["line"].to_pylist()) for chunk in chunks]
        ).ravel()
        yield _pack(
            buckets, np.repeat(batch["node"].to_numpy(), similarity.bands), parts
        )


def _repack(parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for packs in split_batches_by_size(batches, "buckets", 8 * ENTRIES_PER_BATCH):
        yield _pack(*_unpack(packs), parts)


def _pack(buckets: np.ndarray, nodes: np.ndarray, parts: int) -> pa.RecordBatch:
    # A bucket that is hot within one batch is already known to be shared. Two of its entries go to its own
    # partition to mark it as shared there. To limit skew, the rest go together to a batch-dependent partition.
    order = buckets.argsort()
    bounds = find_run_bounds(buckets[order])
    is_hot = np.diff(bounds) >= 4
    part_ids = buckets % parts
    part_ids[
        order[concat_ranges(bounds[:-1][is_hot] + 2, np.diff(bounds)[is_hot] - 2)]
    ] += part_ids.sum()
    part_ids %= parts

    order = part_ids.astype(np.min_scalar_type(parts)).argsort(kind="stable")
    indices_by_part = [
        order[start:end] for start, end in pairwise(find_run_bounds(part_ids[order]))
    ]
    return pa.record_batch(
        {
            "part": [part_ids[indices[0]] for indices in indices_by_part],
            "buckets": [buckets[indices].tobytes() for indices in indices_by_part],
            "nodes": [nodes[indices].tobytes() for indices in indices_by_part],
        }
    )


def _unpack(packs: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(packs[name].to_pylist()), np.int64)
        for name in ("buckets", "nodes")
    ]


def _unpack_shared(packs: pa.Table) -> pa.Table:
    buckets, nodes = _unpack(packs)
    order = buckets.argsort()
    bucket_sizes = np.diff(find_run_bounds(buckets[order]))
    shared_indices = order[np.repeat(bucket_sizes > 1, bucket_sizes)]
    return pa.table({"bucket": buckets[shared_indices], "node": nodes[shared_indices]})


def _link_blocks(
    similarity: LineSimilarity, check_bands: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_group(batches, "block", 256):
        lines = table["line"].to_pylist()
        union_find = UnionFind(len(table))
        pairs = similarity.similar_pairs(
            lines, find_run_bounds(table["block"].to_numpy())
        )
        if check_bands and len(pairs):
            left_buckets, right_buckets = similarity.buckets(lines)[pairs.T]
            pairs = pairs[(left_buckets == right_buckets).any(axis=1)]
        union_find.unite(*pairs.T)
        yield union_find.links(table["node"].to_numpy())
