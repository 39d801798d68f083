"""Prefix filtering to build small candidate groups for templated lines that collide in the same MinHash buckets.

Order each line's shingles from least to most frequent. All overlap between two similar lines lies at or after their
first shared shingle, so that shingle must be in the prefix of both, where shingles are rare and occur in few lines.
The template's own shingles sort last and generate no candidates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from tallyloom.llm.batches import split_batches_by_size
from tallyloom.llm.minhash import LineSimilarity
from tallyloom.llm.tables import store
from tallyloom.operators.skew import join_salted

ROUNDING_MARGIN = 1e-6


def group_by_rare_shingles(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Assign nodes to buckets so that every similar pair shares a `bucket` where at least one of the two is `central`."""
    texts = lines.selectExpr("node", "make_valid_utf8(line) AS line")
    postings = store(
        texts.mapInArrow(
            partial(_explode_shingles, similarity),
            "node long, shingles long, bucket long",
        )
    )
    shared_counts = postings.groupBy("bucket").count().filter("count > 1").hint("merge")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
    # Sets of sizes m and n are similar if their overlap is at least (m + n) * t / (1 + t), which bounds a match's size.
    max_overlap = row_number().over(frequency_window)
    threshold = similarity.threshold
    max_match_size = (
        max_overlap * (1 + 1 / threshold) - col("shingles") + ROUNDING_MARGIN
    )
    prefixes = store(
        join_salted(postings, shared_counts, "bucket")
        .select("bucket", "node", "shingles", max_match_size.alias("reach"))
        .filter(col("reach") >= threshold * col("shingles"))
        .withColumn("central", col("reach") >= col("shingles"))
    )
    # The smaller line of a similar pair has a `reach` of at least its own size, so it is always `central`.
    bucket_stats = prefixes.groupBy("bucket").agg(
        expr("count(*) AS lines"),
        expr("min(shingles) FILTER (WHERE central) AS smallest"),
        expr("max(reach) FILTER (WHERE central) AS farthest"),
    )
    candidates = join_salted(
        prefixes, bucket_stats.filter("lines > 1").hint("merge"), "bucket"
    )
    return candidates.filter("reach >= smallest AND shingles <= farthest").select(
        "bucket", "node", "central"
    )


def _explode_shingles(
    similarity: LineSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "line", 128 << 10):
        sets = similarity.shingle_sets(batch["line"].to_pylist())
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        columns = {
            "node": batch["node"].to_numpy().repeat(sizes),
            "shingles": sizes.repeat(sizes),
        }
        yield pa.record_batch(columns | {"bucket": np.concatenate(sets).view(np.int64)})
