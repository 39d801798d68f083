"""Look up names for arrays of codes, and concatenate text across rows in order."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    floor,
    from_json,
    lit,
    repeat,
    sort_array,
    struct,
    transform,
    when,
)

from tallyloom.operators.skew import join_dimension

NAMED_CODES_TYPE = "array<struct<name: string, code: int>>"
# A lookup table inlined in the query plan is searched linearly, so it must be small.
MAX_INLINE_ENTRIES = 200
POSITIONS_PER_BLOCK = 4096


def with_named_codes(
    df: DataFrame, array_cols: Sequence[str], lookup_df: DataFrame
) -> DataFrame:
    """Replace each array of int codes with an array of (name, code) structs, sorted by name.

    `lookup_df` has two columns: a unique code and its name. Duplicate codes are kept, unknown and null codes
    are dropped, and a null array stays null. A small lookup table is inlined to avoid a shuffle; with a large
    one, each distinct array is resolved once by a join.
    """
    lookup_df = lookup_df.toDF("code", "name")
    entries = lookup_df.orderBy("name", "code").take(MAX_INLINE_ENTRIES + 1)
    if len(entries) > MAX_INLINE_ENTRIES:
        for array_col in array_cols:
            df = _join_code_names(df, array_col, lookup_df)
        return df

    sorted_lookup = from_json(
        lit(json.dumps([entry.asDict() for entry in entries])), NAMED_CODES_TYPE
    )

    def resolve_codes(array_col: str) -> Column:
        """Resolve codes in name order by sorting their lookup indices, which is much cheaper than sorting names."""
        indices = transform(
            array_col,
            lambda code: array_position(sorted_lookup["code"], code).cast("int"),
        )
        matched_indices = F.filter(indices, lambda index: index > 0)
        return transform(
            sort_array(matched_indices), lambda index: element_at(sorted_lookup, index)
        )

    return df.withColumns(
        {array_col: resolve_codes(array_col) for array_col in array_cols}
    )


def _join_code_names(df: DataFrame, array_col: str, lookup_df: DataFrame) -> DataFrame:
    codes_df = df.select(array_col).distinct().withColumn("code", explode(array_col))
    resolved_df = (
        join_dimension(codes_df, lookup_df, "code")
        .groupBy(array_col)
        .agg(sort_array(collect_list(struct("name", "code"))).alias("_named"))
    )
    joined_df = join_dimension(df, resolved_df, array_col, "left")
    named_codes = when(col(array_col).isNotNull(), coalesce("_named", array()))
    return joined_df.withColumn(array_col, named_codes).select(df.columns)


def concat_ordered_text(
    df: DataFrame,
    key: str,
    position_col: str,
    tiebreak_col: str,
    text_col: str,
    sep: str,
) -> DataFrame:
    """Concatenate `text_col` per key, ordered by the integer `position_col` and then `tiebreak_col`.

    Duplicate rows are counted rather than collected, and long sequences are sorted and concatenated in
    blocks across tasks. The final aggregation only concatenates the completed blocks.
    """

    def concat_sorted(*order_cols: str) -> Column:
        return array_join(
            sort_array(collect_list(struct(*order_cols, text_col)))[text_col], sep
        ).alias(text_col)

    repeated_text = concat(
        repeat(concat(text_col, lit(sep)), expr("int(count(*) - 1)")), text_col
    )
    runs = (
        df.groupBy(key, position_col, tiebreak_col, text_col)
        .agg(repeated_text.alias("_run"))
        .withColumn(text_col, col("_run"))
    )
    block = floor(col(position_col) / POSITIONS_PER_BLOCK).alias("_block")
    return (
        runs.groupBy(key, block)
        .agg(concat_sorted(position_col, tiebreak_col))
        .groupBy(key)
        .agg(concat_sorted("_block"))
    )
