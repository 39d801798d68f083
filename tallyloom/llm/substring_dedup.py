"""Exact substring deduplication: remove long byte strings that repeat in a corpus, using sharded suffix arrays.

A suffix array of the whole corpus would not fit in one task, and sharding by document would miss duplicates
across shards, so texts are sharded by content. A window's anchor (minimizer) is its quarter-length substring
with the lowest hash, and consecutive windows with the same anchor form a segment. Identical windows have identical
anchors, so they land in the same shard, where a suffix array matches them byte for byte.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    expr,
    get,
    inline,
    length,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    substring,
    zip_with,
)

from tallyloom.llm.batches import (
    split_batches_by_size,
    reduce_sliding_windows,
    find_run_bounds,
    rebatch_by_group,
)
from tallyloom.llm.documents import (
    KEY_TYPE,
    document_key,
    join_findings,
    evaluate_once,
    text_or_empty,
)
from tallyloom.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tallyloom.llm.tables import store
from tallyloom.operators.skew import join_dimension, join_salted

# `shard` is the hash of a segment's anchor and `digest` is the hash of its bytes. Together they identify its content.
CONTENT_KEY = ["shard", "digest"]
SEGMENT_SCHEMA = f"key {KEY_TYPE}, start int, length int, anchor int, shard long, digest long, copies int"
REPEAT_SCHEMA = "shard long, digest long, first int, last int"
SEPARATOR = 1
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every substring of at least `window` bytes that occurs more than once in the corpus.

    For each row, returns `doc_id`, `n_bytes`, the removed `spans`, and the remainder as bytes (`kept`) and as `text`.

    A byte of the UTF-8 text is removed if it lies in a `window`-byte substring that also occurs elsewhere, in
    the same document or another. All occurrences are removed, including overlapping ones, and matches never cross
    document boundaries. Spans are maximal, with a zero-based `start` and an exclusive `end`. If a span splits a
    character, the remaining bytes become U+FFFD in `text`. `shard_bytes` only controls the suffix array size.

    Null texts are treated as empty, and texts shorter than the window are kept whole. Duplicate rows match each
    other and are all returned, as are rows with a null id. Other columns are ignored, and empty input produces
    empty output. Very long texts are distributed across shards like any other.
    """
    if window < 1:
        raise ValueError("The window must be one byte or more.")
    docs = docs.select("doc_id", "text")
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("bytes"))
    segments = store(
        texts.mapInArrow(partial(_split_into_segments, window), SEGMENT_SCHEMA)
    )

    # A segment that is alone in its shard has nothing to match, so filter it out to avoid shuffling its bytes.
    candidate_shards = (
        segments.groupBy("shard")
        .agg(F.sum("copies").alias("count"))
        .filter("count > 1")
    )
    candidates = store(
        join_salted(segments, candidate_shards.hint("merge"), "shard", "left_semi")
    )
    duplicates = _find_duplicate_windows(
        store(_fetch_segment_bytes(candidates, texts)), window, shard_bytes
    )

    last_copy_start = f"start + (copies - 1) * (length - {window - 1})"
    span = expr(
        f"struct(start + first AS start, {last_copy_start} + last + {window} AS end)"
    )
    by_document = join_salted(
        candidates, duplicates.hint("merge"), CONTENT_KEY
    ).groupBy("key")
    spans = store(
        by_document.agg(
            evaluate_once(sort_array(collect_set(span)), _merge_spans).alias("spans")
        )
    )

    result = join_findings(docs, spans, "left").select(
        "row.*", coalesce("spans", array()).alias("spans")
    )
    remainder = evaluate_once(
        text_or_empty().cast("binary"), lambda data: _remove_spans(data, col("spans"))
    )
    result = result.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "spans",
        remainder.alias("kept"),
    )
    return result.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _fetch_segment_bytes(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct segment, with its `bytes` and its total number of `copies`."""
    distinct = candidates.groupBy(CONTENT_KEY).agg(
        F.sum("copies").alias("copies"),
        F.min(struct("key", "start", "length", "anchor")).alias("source"),
    )
    segment = struct(
        *CONTENT_KEY, "copies", "source.start", "source.length", "source.anchor"
    )
    by_document = distinct.groupBy("source.key").agg(
        collect_list(segment).alias("orders")
    )
    joined = (
        texts.dropDuplicates(["key"])
        .join(by_document.hint("merge"), "key")
        .select("bytes", inline("orders"))
    )
    return joined.selectExpr(
        *CONTENT_KEY, "copies", "anchor", "substring(bytes, start + 1, length) AS bytes"
    )


def _find_duplicate_windows(
    segments: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return each segment's runs of duplicate windows, as the start offsets of the `first` and `last` window."""
    df = segments.selectExpr("*", "struct(shard, digest) AS whole", "0 AS shift")
    levels = []
    stride = window
    while stride > 1:
        sizes = df.selectExpr(*CONTENT_KEY, "length(bytes) AS size")
        # The input segments are distinct, but splitting them can produce duplicate subsegments.
        shard_sizes = (
            (sizes.distinct() if levels else sizes)
            .groupBy("shard")
            .agg(F.sum("size").alias("size"))
        )
        skewed_shards = store(shard_sizes.filter(col("size") > shard_bytes))
        if skewed_shards.isEmpty():
            break
        levels.append(join_dimension(df, skewed_shards, "shard", "left_anti"))
        stride = max(stride // 8, 1)
        df = store(
            _split_skewed_shards(
                join_dimension(df, skewed_shards, "shard", "left_semi"), window, stride
            )
        )

    unsplit_df, *split_dfs = *levels, df
    subsegments = reduce(DataFrame.unionByName, split_dfs, df.limit(0))
    distinct = subsegments.groupBy(*CONTENT_KEY, "bytes").agg(
        F.sum("copies").alias("copies")
    )
    sorted_df = (
        distinct.union(unsplit_df.select(distinct.columns))
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    matches = store(
        sorted_df.mapInArrow(
            partial(_search_shards, window, shard_bytes), REPEAT_SCHEMA
        )
    )
    subsegment_matches = join_salted(subsegments, matches.hint("merge"), CONTENT_KEY)
    return matches.union(
        subsegment_matches.selectExpr("whole.*", "first + shift", "last + shift")
    )


def _split_skewed_shards(segments: DataFrame, window: int, stride: int) -> DataFrame:
    """Split the segments of skewed shards and reshard them on a much longer substring than the anchor.

    Identical windows have their anchor at the same offset. The windows for `stride` consecutive offsets share
    all but `stride - 1` bytes, and that shared `core` determines their new shard. At a stride of 1 the core is the
    entire window, so no skew remains. Each subsegment records its offset (`shift`) in its original segment (`whole`).
    """
    min_band = f"(anchor - length(bytes) + {window}) div {stride}"
    max_band = f"anchor div {stride}"
    return (
        segments.withColumn("band", expr(f"explode(sequence({min_band}, {max_band}))"))
        .withColumn("core", expr(f"int(anchor - band * {stride})"))
        .withColumn("skipped", expr(f"greatest(core - {stride - 1}, 0)"))
        .withColumn(
            "part", expr(f"substring(bytes, skipped + 1, core - skipped + {window})")
        )
        .selectExpr(
            f"xxhash64(band, substring(bytes, core + 1, {window - stride + 1})) AS shard",
            "xxhash64(part) AS digest",
            "anchor - skipped AS anchor",
            "part AS bytes",
            "shift + skipped AS shift",
            "whole",
            "copies",
        )
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted by both start and end."""
    last = F.size(spans) - 1
    opening = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > get(spans, i - 1)["end"])
    )
    closing = F.filter(
        spans, lambda span, i: (i == last) | (span["end"] < get(spans, i + 1)["start"])
    )
    return zip_with(
        opening,
        closing,
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))
    # Casting between binary and string neither validates nor modifies the bytes.
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return concat_ws("", gaps).cast("binary")


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left ^ (left >> 15)) * HASH_MULTIPLIER + right) * HASH_MULTIPLIER


def _split_into_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchor_size = max(window // 4, 1)
    for batch in split_batches_by_size(batches, "bytes", 128 << 10):
        texts = batch["bytes"].to_pylist()
        data = b"".join(texts)
        sizes = np.array([len(text) for text in texts])
        if sizes.max() < window:
            continue
        hashes = reduce_sliding_windows(
            np.frombuffer(data, np.uint8).astype(np.uint32), anchor_size, _mix_hashes
        )
        # Pack the position into the low bits so the minimum also locates the anchor, with ties going to the leftmost.
        packed = (hashes.astype(np.int64) << 32) | np.arange(len(hashes))
        anchors = reduce_sliding_windows(
            packed, window - anchor_size + 1, np.minimum
        ).astype(np.uint32)

        doc_ends = np.cumsum(sizes)
        doc_starts = doc_ends - sizes
        start_limits = doc_ends - window + 1
        anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        splits = np.unique(
            np.concatenate([anchor_changes, doc_starts, start_limits[sizes >= window]])
        )
        rows = np.searchsorted(doc_starts, splits[:-1], side="right") - 1
        in_bounds = splits[:-1] < start_limits[rows]
        rows, starts, lengths = (
            rows[in_bounds],
            splits[:-1][in_bounds],
            np.diff(splits)[in_bounds] + window - 1,
        )
        # A repeated character or short pattern yields consecutive identical segments. Run-length encode them.
        digests = _compute_digests(data, starts, starts + lengths)
        bounds = np.union1d(find_run_bounds(rows), find_run_bounds(digests))
        rows, starts, lengths, digests = (
            values[bounds[:-1]] for values in (rows, starts, lengths, digests)
        )
        anchor_starts = anchors[starts].astype(np.int64)
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "start": (starts - doc_starts[rows]).astype(np.int32),
                "length": lengths.astype(np.int32),
                "anchor": (anchor_starts - starts).astype(np.int32),
                "shard": _compute_digests(
                    data, anchor_starts, anchor_starts + anchor_size
                ),
                "digest": digests,
                "copies": np.diff(bounds).astype(np.int32),
            }
        )


def _compute_digests(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = [
        xxhash.xxh3_64_intdigest(data[a:b])
        for a, b in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _search_shards(
    window: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find runs of duplicate windows. Small shards share one suffix array, and segments are under two windows long."""
    for table in rebatch_by_group(
        batches, "shard", max(shard_bytes // (2 * window), 1)
    ):
        segments = table["bytes"].to_pylist()
        sizes = np.array([len(segment) + 1 for segment in segments])
        offsets = np.cumsum(sizes) - sizes
        text = np.frombuffer(b" ".join(segments) + b"  ", np.uint8) + np.uint16(
            SEPARATOR + 1
        )
        text[offsets + sizes - 1], text[-1] = SEPARATOR, 0

        predecessors, lcp = compute_permuted_lcp(
            text, build_suffix_array(text), SEPARATOR
        )
        is_duplicate = lcp >= window
        is_duplicate[predecessors[is_duplicate]] = True
        # If a segment has multiple copies, all of its windows are duplicates.
        has_copies = table["copies"].to_numpy() > 1
        for offset, size in zip(offsets[has_copies], sizes[has_copies], strict=True):
            is_duplicate[offset : offset + size - window] = True

        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(offsets, run_starts, side="right") - 1
        runs = table.select(CONTENT_KEY).take(rows)
        runs = runs.append_column(
            "first", pa.array(run_starts - offsets[rows], pa.int32())
        )
        yield from runs.append_column(
            "last", pa.array(run_ends - 1 - offsets[rows], pa.int32())
        ).to_batches()
