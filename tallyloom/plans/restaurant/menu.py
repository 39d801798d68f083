"""Menu reports: dish sales, category margins and customer preferences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tallyloom.functions.numbers import to_money, percentage
from tallyloom.operators.ranking import get_earliest_rows, get_top_rows_per_group, top_n
from tallyloom.operators.skew import join_dimension
from tallyloom.plans.restaurant.tables import read_dishes, read_order_lines
from tallyloom.sources.tables import Source


def top_dishes(spark: SparkSession, source: Source, *, count: int = 5) -> DataFrame:
    """Return the top `count` dishes ranked by quantity sold, breaking ties by lowest product ID."""
    ranked_df = top_n(
        _aggregate_dish_quantities(spark, source),
        [desc("quantity"), "product_id"],
        count,
        rank="sales_rank",
    )
    return ranked_df.selectExpr(
        "sales_rank", "product_id", "product_name", "quantity AS total_quantity_sold"
    )


def category_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, gross profit and margin per menu category, excluding dishes with a null price or cost."""
    return (
        _aggregate_dish_quantities(spark, source)
        .dropna(subset=["price", "cost", "category"])
        .groupBy("category")
        .agg(
            to_money("sum(price * quantity)").alias("revenue"),
            to_money("sum((price - cost) * quantity)").alias("gross_profit"),
        )
        .withColumn("gross_margin_pct", percentage("gross_profit", "revenue"))
    )


def favourite_dishes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's most-ordered dish by quantity, including ties."""
    totals_df = (
        read_order_lines(spark, source)
        .groupBy("customer_id", "product_id")
        .agg(F.sum("quantity").alias("total_qty"))
    )
    matched_df = join_dimension(totals_df, read_dishes(spark, source), "product_id")
    favourites_df = get_top_rows_per_group(
        matched_df, ["customer_id"], [desc("total_qty")]
    )
    return favourites_df.select(
        "customer_id", "product_id", "product_name", "total_qty"
    )


def first_order_dishes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the known dishes in each customer's first order (earliest order date, then lowest order ID)."""
    first_order_lines_df = get_earliest_rows(
        read_order_lines(spark, source), "customer_id", ["order_date", "order_id"]
    )
    return join_dimension(
        first_order_lines_df, read_dishes(spark, source), "product_id"
    ).selectExpr(
        "order_item_id",
        "customer_id",
        "order_id",
        "order_date AS first_order_date",
        "product_name",
    )


def _aggregate_dish_quantities(spark: SparkSession, source: Source) -> DataFrame:
    quantities_df = (
        read_order_lines(spark, source)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    return quantities_df.join(read_dishes(spark, source), "product_id")
