"""Order and revenue metrics by store and over time, plus a denormalized view for reporting tools."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, lag, unix_date

from tallyloom.functions.dates import month_start
from tallyloom.functions.numbers import from_cents, percentage, ratio
from tallyloom.operators.ranking import top_n
from tallyloom.operators.skew import join_dimension
from tallyloom.plans.restaurant.tables import (
    read_members,
    read_order_lines,
    read_priced_dishes,
    read_priced_lines,
    read_stores,
)
from tallyloom.sources.tables import Source, publish_view

log = logging.getLogger(__name__)


def store_order_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order count, revenue and average order value for each known store."""
    totals = (
        read_priced_lines(spark, source)
        .groupBy("store_id")
        .agg(
            count_distinct("order_id").alias("total_orders"),
            from_cents("sum(cents)").alias("total_revenue"),
        )
    )
    store_totals = read_stores(spark, source).join(totals, "store_id")
    return store_totals.withColumn(
        "avg_order_value", ratio("total_revenue", "total_orders")
    )


def store_rolling_orders(
    spark: SparkSession, source: Source, *, days: int = 30
) -> DataFrame:
    """Return daily order counts per store with a rolling total over `days` calendar days, for load monitoring."""
    rolling_window = (
        Window.partitionBy("store_id")
        .orderBy(unix_date("order_date"))
        .rangeBetween(1 - days, 0)
    )
    return (
        read_order_lines(spark, source)
        .groupBy("store_id", "order_date")
        .agg(count_distinct("order_id").alias("orders_that_day"))
        .withColumn(
            f"rolling_{days}day_orders", F.sum("orders_that_day").over(rolling_window)
        )
    )


def monthly_revenue_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue and its growth relative to the previous month with sales."""
    monthly_revenue = (
        read_priced_lines(spark, source)
        .groupBy(month_start("order_date").alias("month"))
        .agg(from_cents("sum(cents)").alias("revenue"))
    )
    # An unpartitioned window is safe here because there is only one row per month.
    with_previous = monthly_revenue.withColumn(
        "previous", lag("revenue").over(Window.orderBy("month"))
    )
    return with_previous.select(
        "month",
        "revenue",
        percentage("revenue - previous", "previous", 1).alias("mom_growth_pct"),
    )


def restaurant_order_details_job(
    spark: SparkSession, source: Source, *, preview_rows: int = 10
) -> DataFrame:
    """Publish the `restaurant_order_details` view: order lines with store, dish, line total and membership status.

    Lines without a matching store or priced dish are dropped. Logs the number of dropped lines and a
    preview of the view.
    """
    lines = join_dimension(
        read_priced_lines(spark, source), read_stores(spark, source), "store_id"
    )
    membership = read_members(spark, source)
    log.info(
        "Order lines left out: %s",
        unmatched_order_lines(spark, source).first().asDict(),
    )

    sort_columns = ["customer_id", "order_date", "order_item_id"]
    for row in (
        _build_order_details(top_n(lines, sort_columns, preview_rows), membership)
        .orderBy(sort_columns)
        .take(preview_rows)
    ):
        log.info("Preview: %s", row.asDict())
    return publish_view(
        _build_order_details(lines, membership), "restaurant_order_details"
    )


def unmatched_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row counting the order lines dropped from the details view for a missing store or priced dish."""
    known_stores = read_stores(spark, source).selectExpr(
        "store_id", "true AS has_store"
    )
    known_dishes = read_priced_dishes(spark, source).selectExpr(
        "product_id", "true AS has_dish"
    )
    lines = join_dimension(
        read_order_lines(spark, source), known_stores, "store_id", "left"
    )
    return join_dimension(lines, known_dishes, "product_id", "left").selectExpr(
        "count_if(has_store IS NULL) AS without_store",
        "count_if(has_dish IS NULL) AS without_priced_dish",
        "count_if(has_store IS NULL OR has_dish IS NULL) AS left_out",
    )


def _build_order_details(lines: DataFrame, membership: DataFrame) -> DataFrame:
    return join_dimension(lines, membership, "customer_id", "left").select(
        "order_item_id",
        "customer_id",
        "order_id",
        "order_date",
        "store_name",
        "product_name",
        "category",
        "quantity",
        "price",
        from_cents("cents").alias("line_total"),
        expr("IF(join_date <= order_date, 'Y', 'N') AS member_at_time_of_order"),
    )
