"""Basket lines and their amounts. Duplicate and out-of-range lines are included as is."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyloom.sources.tables import Source, read_table

DISCOUNT_CENTS = "gross_revenue * 100 - net_cents"


def basket_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read basket lines and add amount columns. Prices and discount percentages are integers, so net cents are exact.

    Cents are summed as 64-bit integers. Amounts above about 9 * 10 ** 16 raise an overflow error instead of wrapping.
    """
    return read_table(spark, source, "basket_lines").selectExpr(
        "*",
        "qty AS total_qty",
        "bigint(qty) * price AS gross_revenue",
        "bigint(qty) * price * (100L - discount) AS net_cents",
    )


def amount_sums() -> list[Column]:
    """Return sum expressions for the amount columns, usable on basket lines or pre-aggregated rows."""
    return [
        expr(f"sum({name}) AS {name}")
        for name in ("total_qty", "gross_revenue", "net_cents")
    ]


def customer_type() -> Column:
    """Return an aggregate expression that labels a transaction 'Member' if any of its lines used a loyalty card."""
    return expr("IF(bool_or(member), 'Member', 'Non-Member') AS customer_type")
