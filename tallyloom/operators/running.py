"""Row numbers and running totals over groups too large for a single task.

A window function sorts each group in a single task. These operators instead range-partition a large
group into consecutive slices, process each slice independently, and then offset it by the totals of
the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tallyloom.operators.skew import (
    estimate_size_in_bytes,
    get_shuffle_partitions,
    split_factor,
)
from tallyloom.sources.scratch import materialize

Order = Sequence[Column | str]

# Each slice is written as a file, so small inputs get fewer slices than there are shuffle partitions.
MIN_BYTES_PER_SLICE = 128 << 10


def with_row_numbers(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add consecutive row numbers starting at 1. Tied rows get distinct numbers."""
    sorted_df = with_range_slices(
        df, order_by, _estimate_slice_count(df)
    ).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_df.withColumn("_position", monotonically_increasing_id())
    )

    # One row per slice: small enough for an unpartitioned window and a broadcast.
    slice_stats = indexed.groupBy("_slice").agg(
        count("*").alias("rows"), F.max("_position").alias("last")
    )
    offsets = slice_stats.selectExpr(
        "_slice", "sum(rows) OVER (ORDER BY _slice) - last AS _shift"
    )
    joined = indexed.join(broadcast(offsets), "_slice")
    return joined.select(expr("_position + _shift").alias(output_col), *df.columns)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add running totals per key. `amounts` maps each output column name to the expression to sum.

    Totals include the current row. Tied rows accumulate one at a time, so summing 1 yields row numbers.
    Only hot keys are sliced; all other keys use a regular window.
    """
    num_splits = split_factor(df, keys)
    if num_splits is None:
        return _compute_window_totals(df, keys, order_by, amounts)
    unskewed_totals = _compute_window_totals(
        df.filter(num_splits == 1), keys, order_by, amounts
    )
    return unskewed_totals.unionByName(
        _compute_sliced_totals(df.filter(num_splits > 1), keys, order_by, amounts)
    )


def _compute_window_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.sum(amount).over(running_window) for name, amount in amounts.items()}
    )


def _compute_sliced_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    join_key = struct(*keys, "_slice").alias("_piece")
    num_slices = _estimate_slice_count(df)
    sliced = materialize(with_range_slices(df, [*keys, *order_by], num_slices))

    # Offsets have at most one row per hot key plus one per slice, both bounded by the shuffle partition count.
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            join_key,
            struct(
                *(F.sum(name).over(preceding).alias(name) for name in amounts)
            ).alias("_carried"),
        )
    )
    totals = {
        name: expr(f"coalesce({name} + _carried.{name}, {name}, _carried.{name})")
        for name in amounts
    }
    repartitioned = sliced.repartitionById(num_slices, "_slice")
    local_totals = _compute_window_totals(
        repartitioned, [*keys, "_slice"], order_by, amounts
    ).select("*", join_key)
    return (
        local_totals.join(broadcast(offsets), "_piece")
        .withColumns(totals)
        .drop("_piece", "_slice", "_carried")
    )


def _estimate_slice_count(df: DataFrame) -> int:
    """Choose an explicit slice count, since AQE uses compressed sizes and would coalesce slices of identical rows."""
    return min(
        get_shuffle_partitions(df.sparkSession),
        estimate_size_in_bytes(df) // MIN_BYTES_PER_SLICE + 2,
    )


def with_range_slices(df: DataFrame, order_by: Order, num_slices: int) -> DataFrame:
    """Range-partition by `order_by` and add the partition ID as `_slice`, which increases with the sort order.

    Range boundaries are sampled, so materialize the result before reusing it. The input partition ID
    is the last range key, so even identical rows are distributed across slices.
    """
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        num_slices, *order_by, "_origin"
    )
    return partitioned.withColumn("_slice", spark_partition_id()).drop("_origin")
