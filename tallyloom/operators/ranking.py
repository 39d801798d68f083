"""Select the top-ranked or earliest rows, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number, struct

from tallyloom.operators.skew import join_dimension


def top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank: str | None = None
) -> DataFrame:
    """Return the top `n` rows, optionally numbered in the column `rank`. Each task emits only its local top `n`."""
    top_rows = df.orderBy(*order_by).limit(n)
    return (
        top_rows.select(row_number().over(Window.orderBy(*order_by)).alias(rank), "*")
        if rank
        else top_rows
    )


def get_top_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top-ranked rows per group, including ties. Intended for aggregated data with small groups."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def get_earliest_rows(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the earliest rows per key by the non-null `order_by` columns, including ties.

    Intended for raw fact tables, where any number of rows may tie and a window would put them all in one task.
    """
    min_per_key = (
        df.groupBy(key)
        .agg(F.min(struct(*order_by)).alias("first"))
        .select(key, "first.*")
    )
    return join_dimension(df, min_per_key, [key, *order_by], "left_semi")
