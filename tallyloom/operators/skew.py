"""Hot key detection and skew-aware joins."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Tables this small are broadcast even when auto-broadcast is disabled, to avoid shuffling the fact table.
TINY_BYTES = 256 << 10
SAMPLE_FRACTION = 0.01
# Below these thresholds, an input is not worth sampling and a key is not worth splitting, regardless of skew.
MIN_SAMPLED_BYTES = 1 << 20
MIN_HOT_ROWS = 20_000
SALTABLE_JOINS = ("inner", "left", "left_semi", "left_anti")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Whether the rows are tiny or within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_in_bytes(df) <= max(threshold, TINY_BYTES)


def split_factor(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a column with the number of splits for each row's key, or None if there are no hot keys.

    A key is hot if its sampled row count exceeds the average per shuffle partition, so there are never
    more hot keys than partitions. Other keys get 1. Sampling affects only how work is distributed,
    never the results.
    """
    if estimate_size_in_bytes(df) < MIN_SAMPLED_BYTES:
        return None
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = xxhash64(*keys)
    sample = df.select(key_hash.alias("fingerprint")).sample(SAMPLE_FRACTION, seed=1)
    top_counts = dict(
        sample.rollup("fingerprint")
        .count()
        .orderBy(desc("count"))
        .take(num_partitions + 1)
    )
    rows_per_partition = top_counts.pop(None, 0) / num_partitions

    keys_by_splits = defaultdict(list)
    for key, count in top_counts.items():
        if count > max(rows_per_partition, MIN_HOT_ROWS * SAMPLE_FRACTION):
            keys_by_splits[
                2 ** math.ceil(math.log2(4 * count / rows_per_partition))
            ].append(key)
    if not keys_by_splits:
        return None
    return coalesce(
        *(when(key_hash.isin(hot_keys), n) for n, hot_keys in keys_by_splits.items()),
        lit(1),
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a dimension of any size, handling skewed join keys.

    A dimension within the broadcast threshold is broadcast to avoid shuffling the facts. Larger ones
    fall back to `join_salted`. `condition` is an additional join predicate.

    Filter the facts before this join: salting blocks predicate pushdown to the scan.
    """
    if how in SALTABLE_JOINS and can_broadcast(dimension):
        return _join(
            facts,
            broadcast(dimension),
            [on] if isinstance(on, str) else list(on),
            how,
            condition,
        )
    return join_salted(facts, dimension, on, how, condition, sample_from)


def join_salted(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    sample_from: DataFrame | None = None,
    sample_on: str | None = None,
) -> DataFrame:
    """Join with salting to distribute hot keys across tasks, replicating dimension rows only for those keys.

    If the facts are expensive to compute, pass their source data as `sample_from` to detect hot keys
    there instead. If the join key is expensive, pass a cheap component of it as `sample_on`: a composite
    key can only be hot if each of its components is.
    """
    if how not in SALTABLE_JOINS:
        raise ValueError(f"A {how} join could return repeated dimension rows.")
    keys = [on] if isinstance(on, str) else list(on)
    # Streams cannot be sampled, but the micro-batch size bounds the number of rows per key.
    num_splits = (
        None
        if facts.isStreaming
        else split_factor(sample_from or facts, [sample_on] if sample_on else keys)
    )
    if num_splits is None:
        return _join(facts, dimension, keys, how, condition)
    return _join(
        *_salt(facts, dimension, keys, num_splits, "_salt"),
        [*keys, "_salt"],
        how,
        condition,
    ).drop("_salt")


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: str, sample_from: DataFrame | None = None
) -> DataFrame:
    """Inner join like `join_dimension`, but handle skew on both sides by salting each side separately."""
    num_splits = None if can_broadcast(right) else split_factor(right, [on])
    if num_splits is None:
        return join_dimension(left, right, on, sample_from=sample_from)
    right, replicated = _salt(right, left, [on], num_splits, "_share")
    return join_salted(
        replicated, right, [on, "_share"], sample_from=sample_from or left, sample_on=on
    ).drop("_share")


def with_match_flag(
    df: DataFrame, known: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in `known`. No rows are dropped or duplicated."""
    known_keys = known.select(on).distinct().withColumn(flag_col, lit(True))
    return join_dimension(df, known_keys, on, "left").fillna({flag_col: False})


def _salt(
    skewed: DataFrame, other: DataFrame, keys: list[str], num_splits: Column, name: str
) -> tuple[DataFrame, DataFrame]:
    # Salt by input partition ID: unlike a random number it is stable across task retries, and unlike
    # a row hash it also separates identical rows.
    salted = skewed.withColumn(name, spark_partition_id() % num_splits)
    other_cast = other.withColumns(
        {key: col(key).try_cast(dtype) for key, dtype in skewed.select(keys).dtypes}
    )
    return salted, other_cast.withColumn(
        name, explode(sequence(lit(0), num_splits - 1))
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return left.join(right, keys, how)
    aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    return left.join(
        right.withColumnsRenamed(aliases), [*key_conditions, condition], how
    ).drop(*aliases.values())
