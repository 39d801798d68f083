"""Compute running totals from deltas.

The number of customers in a given state each month is the cumulative sum of entries into and exits
from that state. This avoids generating one row per customer per month.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, explode, expr, lead

from tallyloom.functions.dates import monthly_dates


def compute_monthly_running_totals(
    deltas: DataFrame, keys: Sequence[str], amount_cols: Sequence[str]
) -> DataFrame:
    """Return the running total of each amount column per key and `month`, plus the overall `last_month`.

    Each key gets a row for every month from its first delta through `last_month`. Keys should have low
    cardinality, because all monthly sums pass through an unpartitioned window.
    """
    monthly_df = deltas.groupBy(*keys, "month").agg(
        *(F.sum(name).alias(name) for name in amount_cols)
    )
    window = Window.partitionBy(*keys).orderBy("month")
    valid_until = coalesce(add_months(lead("month").over(window), -1), "last_month")
    return (
        monthly_df.withColumn("last_month", expr("max(month) OVER ()"))
        .withColumns(
            {name: F.sum(name).over(window) for name in amount_cols}
            | {"_until": valid_until}
        )
        .withColumn("month", explode(monthly_dates("month", "_until")))
        .drop("_until")
    )
