"""A two-pass external shuffle into training shards: hash-partition into buckets, then run Fisher-Yates on each."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_union,
    call_function,
    ceil,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallyloom.llm.documents import evaluate_once
from tallyloom.llm.tables import CHECKPOINT_SETTINGS, store
from tallyloom.operators.skew import join_dimension, get_shuffle_partitions
from tallyloom.session import session_settings

# Per-record memory overhead in bytes. This also limits how many tiny records share a bucket.
RECORD_OVERHEAD = 256
COPIES_PER_BLOCK = 1024
BUCKETS_PER_BLOCK = 4096
# Lets the join on bucket and index reuse the existing partitioning by bucket, avoiding another shuffle.
CO_PARTITIONED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false"
}


def write_shards(
    records: DataFrame,
    output_dir: str,
    shards: int = 8,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Write the records in uniformly random order to `output_dir/shard=N` and return the written data.

    The first pass partitions the records into buckets of about `bucket_bytes` using a seeded hash of all
    their values. The second shuffles and writes each bucket in its own task, using Fisher-Yates. The
    concatenated buckets are split into shards whose row counts differ by at most one. `slot` is the zero-based
    row index within a shard, and matches the row order when its files are read in name order. The order is
    deterministic for the same records and arguments, regardless of input partitioning. `output_dir` must not exist.

    Nulls and empty texts are treated as ordinary values, and a very long record just makes its bucket larger.
    Duplicate records are all preserved and shuffled independently. Existing `shard` and `slot` columns are
    replaced; all others are preserved. Empty input writes no shards, and very small input omits some shards.
    The input is read more than once, so it must not change between reads.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    hashed = _with_digest_and_size(records.drop("shard", "slot"), seed)
    digest_stats = store(
        hashed.groupBy("digest").agg(
            F.count("*").alias("copies"), F.sum("size").alias("size")
        )
    )
    total_rows, total_bytes = digest_stats.selectExpr(
        "coalesce(sum(copies), 1)", "coalesce(sum(size), 0)"
    ).first()
    n_buckets = max(shards, math.ceil(total_bytes / bucket_bytes))
    bucket = (
        pmod(xxhash64("digest", "copy"), lit(n_buckets)).cast("int").alias("bucket")
    )

    duplicate_counts = store(
        digest_stats.filter("copies > 1").select("digest", "copies")
    )
    bucketed = (
        _number_duplicates(hashed.drop("size"), duplicate_counts)
        .select("*", bucket)
        .repartitionById(n_buckets, "bucket")
    )
    indexed = bucketed.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY bucket ORDER BY digest, copy) - 1 AS index",
    )

    bucket_counts = (
        _number_duplicates(digest_stats.select("digest"), duplicate_counts)
        .groupBy(bucket)
        .count()
    )
    offsets = _with_offsets(store(bucket_counts)).repartitionById(n_buckets, "bucket")
    permutation = fisher_yates(col("count").cast("int"), xxhash64(lit(seed), "bucket"))
    permuted = indexed.join(
        offsets.select("bucket", "offset", inline(permutation)).hint("shuffle_hash"),
        ["bucket", "index"],
    )

    sharded = (
        permuted.withColumn(
            "shard", expr(f"int((offset + place) * {shards} div {total_rows})")
        )
        .withColumn(
            "slot",
            expr(
                f"offset + place - (shard * {total_rows}L + {shards - 1}) div {shards}"
            ),
        )
        .select("record.*", "slot", "shard")
        .sortWithinPartitions("shard", "slot")
    )
    with session_settings(
        records.sparkSession, CHECKPOINT_SETTINGS | CO_PARTITIONED_JOIN_SETTINGS
    ):
        sharded.write.partitionBy("shard").parquet(output_dir)
    return records.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def fisher_yates(count: Column, seed: Column) -> Column:
    """Return an array mapping each item's original `index` to its shuffled position, `place`. Requires `count` >= 1.

    Step i swaps the item at position i with the one at a random target from 0 to i. SQL arrays are immutable and
    copying one per swap would take quadratic time, so the swaps are traced rather than applied. Step i moves
    item i to its target. The item stays there until a later step k targets that position and moves it to
    position k, where the same can happen again. Sorting the accesses gives the next step to touch each position.
    """
    size = count.cast("long")
    steps = sequence(lit(0), count - 1)

    def get_swap_target(step: Column) -> Column:
        return pmod(xxhash64(seed, step), step + 1)

    # An access is encoded as position * size + step. Each step accesses its swap target and its own position.
    def get_step(access: Column) -> Column:
        return (access % size).cast("int")

    def get_position(access: Column) -> Column:
        return call_function("div", access, size).cast("int")

    def trace_swaps(accesses: Column) -> Column:
        def get_next_step(access: Column, i: Column) -> Column:
            next_access = get(accesses, i + 1)
            return when(
                get_position(next_access) == get_position(access), get_step(next_access)
            )

        def get_pointer(access: Column, i: Column) -> Column:
            return when(
                get_position(access) == get_step(access),
                coalesce(get_next_step(access, i), get_position(access)),
            )

        def resolve(ends: Column, access: Column, i: Column) -> Column:
            final_position = coalesce(
                get(ends, get_next_step(access, i)), get_position(access)
            )
            mapping = struct(
                get_step(access).alias("index"), final_position.alias("place")
            )
            return when(
                get_swap_target(get_step(access)) == get_position(access), mapping
            )

        # Pointer jumping resolves every position to the end of its swap chain in O(log n) rounds.
        rounds = sequence(lit(0), ceil(log2(size)))
        pointers = array_compact(transform(accesses, get_pointer)).cast("array<int>")
        chain_ends = aggregate(
            rounds,
            pointers,
            lambda acc, _: transform(acc, lambda position: get(acc, position)),
        )
        return evaluate_once(
            chain_ends,
            lambda ends: array_compact(
                transform(accesses, lambda x, i: resolve(ends, x, i))
            ),
        )

    target_accesses = transform(steps, lambda step: get_swap_target(step) * size + step)
    source_accesses = transform(steps, lambda step: step * size + step)
    return evaluate_once(
        sort_array(array_union(target_accesses, source_accesses)), trace_swaps
    )


def _with_digest_and_size(records: DataFrame, seed: int) -> DataFrame:
    """Pack each row into a `record` struct and add its 128-bit `digest` and estimated in-memory `size`."""
    hash_inputs, size = [], lit(RECORD_OVERHEAD).cast("long")
    for field in records.schema:
        value = col("record")[field.name]
        # Spark cannot hash maps and skips nulls when hashing. JSON and a null flag keep such records distinct.
        is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
        value = to_json(value) if is_nested else value
        hash_inputs += [value.isNull(), value]
        if is_nested or isinstance(field.dataType, StringType | BinaryType):
            size += coalesce(octet_length(value), lit(0))
    digest = struct(
        *(
            xxhash64(lit(seed), lit(half), *hash_inputs).alias(half)
            for half in ("high", "low")
        )
    )
    return records.select(struct("*").alias("record")).select(
        "record", digest.alias("digest"), size.alias("size")
    )


def _number_duplicates(df: DataFrame, duplicate_counts: DataFrame) -> DataFrame:
    """Add a `copy` index within each digest. To avoid skew, rows are deduplicated and re-exploded across partitions."""
    unique_rows = join_dimension(
        df, duplicate_counts, "digest", "left_anti"
    ).withColumn("copy", lit(0).cast("long"))
    deduplicated = join_dimension(df, duplicate_counts, "digest").dropDuplicates(
        ["digest"]
    )
    blocks = deduplicated.withColumn(
        "first", expr(f"explode(sequence(0, copies - 1, {COPIES_PER_BLOCK}))")
    )
    repartitioned = blocks.repartition(
        get_shuffle_partitions(df.sparkSession), "digest", "first"
    )
    copies = repartitioned.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {COPIES_PER_BLOCK}, copies) - 1)) AS copy",
    )
    return unique_rows.unionByName(copies.select(unique_rows.columns))


def _with_offsets(bucket_counts: DataFrame) -> DataFrame:
    """Add `offset`, the total `count` of all preceding buckets. The unpartitioned window sees only one row per block."""
    with_block = bucket_counts.withColumn(
        "block", expr(f"bucket div {BUCKETS_PER_BLOCK}")
    )
    blocks = with_block.groupBy("block").agg(F.sum("count").alias("total"))
    blocks = blocks.selectExpr(
        "block", "sum(total) OVER (ORDER BY block) - total AS before"
    )
    offset_in_block = "sum(count) OVER (PARTITION BY block ORDER BY bucket) - count"
    return with_block.join(blocks, "block").selectExpr(
        "bucket", "count", f"before + {offset_in_block} AS offset"
    )
