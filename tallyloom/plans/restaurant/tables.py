"""Table readers shared by the restaurant reports.

The sources enforce no constraints: an order line may reference an unknown customer, store or dish, and
its quantity may be zero or negative. Quantities are always used as is.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyloom.operators.skew import join_dimension
from tallyloom.sources.tables import Source, read_lookup, read_table


def read_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "restaurant_lines")


def read_customers(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "restaurant_customers")


def read_members(spark: SparkSession, source: Source) -> DataFrame:
    """Return the loyalty scheme members and their join dates."""
    return (
        read_customers(spark, source)
        .filter("join_date IS NOT NULL")
        .select("customer_id", "join_date")
    )


def read_stores(spark: SparkSession, source: Source) -> DataFrame:
    return read_lookup(spark, source, "store").selectExpr(
        "id AS store_id", "name AS store_name", "city"
    )


def read_dishes(spark: SparkSession, source: Source) -> DataFrame:
    return read_lookup(spark, source, "dish").selectExpr(
        "id AS product_id",
        "name AS product_name",
        "category",
        "price",
        "cost",
        "bigint(price * 100) AS price_cents",
    )


def read_priced_dishes(spark: SparkSession, source: Source) -> DataFrame:
    return read_dishes(spark, source).filter("price IS NOT NULL")


def read_priced_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Join order lines to dishes that have a price and add the line amount as `cents`.

    Integer cents are as exact as decimals, and Spark sums them much faster.
    """
    lines_df = join_dimension(
        read_order_lines(spark, source), read_priced_dishes(spark, source), "product_id"
    )
    return lines_df.withColumn("cents", expr("price_cents * quantity"))
