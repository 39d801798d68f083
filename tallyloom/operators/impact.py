"""Compare metrics before and after an event."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import datediff

from tallyloom.functions.numbers import to_money, percentage


def filter_event_window(
    df: DataFrame, date_col: str, event_date: Column, window_days: Column
) -> DataFrame:
    """Keep rows within `window_days` before or after the event and add an `after_event` flag.

    Both windows have the same length. The event date is the first day of the post-event window.
    """
    offset = datediff(date_col, event_date)
    return df.filter((offset >= -window_days) & (offset < window_days)).withColumn(
        "after_event", offset >= 0
    )


def compare_before_and_after(
    df: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Sum `amount_col` per group before and after the event and compute the change. An empty window yields null."""
    before_col = f"before_{amount_col}"
    after_col = f"after_{amount_col}"
    totals_df = df.groupBy(*keys).agg(
        to_money(f"sum({amount_col}) FILTER (WHERE NOT after_event)").alias(before_col),
        to_money(f"sum({amount_col}) FILTER (WHERE after_event)").alias(after_col),
    )
    change = f"{after_col} - {before_col}"
    return totals_df.withColumns(
        {
            "change_amount": to_money(change),
            "pct_change": percentage(change, before_col),
        }
    )
