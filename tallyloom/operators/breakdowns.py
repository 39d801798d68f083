"""Compute multiple groupings of a DataFrame in a single aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, inline, lit, struct

from tallyloom.functions.columns import Expression, as_column
from tallyloom.functions.numbers import percentage


def with_total(df: DataFrame, column: str, total_label: str | int | None) -> DataFrame:
    """Duplicate each row with `total_label` in `column` to add a grand total group, even for empty input."""
    exploded_df = df.withColumn(column, explode(array(column, lit(total_label))))
    return ensure_group(exploded_df, **{column: total_label})


def ensure_group(df: DataFrame, **labels: str | None) -> DataFrame:
    """Append a placeholder row with these labels and nulls elsewhere, so the group is reported even when empty.

    Aggregates ignore the nulls, but `count(*)` includes the placeholder, so count a column instead.
    """
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        *(lit(v).alias(k) for k, v in labels.items())
    )
    return df.unionByName(placeholder, allowMissingColumns=True)


def stack_breakdowns(
    df: DataFrame,
    output_cols: Sequence[str],
    breakdowns: Mapping[str, Sequence[Expression]],
    keep: Sequence[str],
) -> DataFrame:
    """Explode each row into one row per breakdown.

    `output_cols` receive the breakdown name followed by its expressions. The `keep` columns
    are passed through unchanged.
    """

    def to_struct(*values: Expression) -> Column:
        return struct(
            *(
                as_column(value).alias(name)
                for name, value in zip(output_cols, values, strict=True)
            )
        )

    structs = [
        to_struct(lit(breakdown), *values) for breakdown, values in breakdowns.items()
    ]
    return df.select(inline(array(*structs)), *keep)


def percentage_of_group(value_col: str, keys: Sequence[str], scale: int) -> Column:
    """Return `value_col` as a percentage of its group total. Intended for already aggregated rows."""
    return percentage(
        value_col, F.sum(value_col).over(Window.partitionBy(*keys)), scale
    )
