"""Pizza order reports: volume by time period, customer and pizza type, and revenue."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, size, when

from tallyloom.functions.dates import hour_start, month_label, week_start, weekday_name
from tallyloom.functions.numbers import to_money
from tallyloom.operators.breakdowns import stack_breakdowns
from tallyloom.operators.ranking import top_n
from tallyloom.operators.skew import join_dimension
from tallyloom.plans.delivery import clean
from tallyloom.plans.delivery.kitchen import read_menu
from tallyloom.sources.tables import Source


def pizza_order_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Count pizzas and distinct orders by hour of day, weekday, week and month, and in total, for staffing."""
    hourly_counts = (
        clean.read_pizzas(spark, source)
        .filter("order_time IS NOT NULL")
        .groupBy("order_id", hour_start("order_time").alias("hour"))
        .count()
    )
    grains = {
        "hour": ["lpad(hour(hour), 2, '0')"],
        "weekday": [weekday_name("hour")],
        "week": [week_start("hour").cast("string")],
        "month": [month_label("hour")],
        "total": ["'all'"],
    }
    return (
        stack_breakdowns(
            hourly_counts, ["grain", "bucket"], grains, keep=["order_id", "count"]
        )
        .groupBy("grain", "bucket")
        .agg(
            F.sum("count").alias("pizza_count"),
            count_distinct("order_id").alias("order_count"),
        )
    )


def pizza_changes_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Count each customer's pizzas, and those delivered with any change, no change, or both exclusions and extras."""
    return (
        clean.read_pizzas_with_delivery_status(spark, source)
        .filter("customer_id IS NOT NULL")
        .withColumn(
            "kinds_of_change", expr("int(size(exclusions) > 0) + int(size(extras) > 0)")
        )
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS pizzas_ordered"),
            expr("count_if(delivered AND kinds_of_change > 0) AS has_changes"),
            expr("count_if(delivered AND kinds_of_change = 0) AS no_changes"),
            expr("count_if(delivered AND kinds_of_change = 2) AS both_changes"),
        )
    )


def delivered_pizzas_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Count delivered pizzas by menu item."""
    counts = (
        clean.read_pizzas_with_delivery_status(spark, source)
        .filter("delivered")
        .groupBy("pizza_id")
        .count()
    )
    counts_with_names = counts.join(read_menu(spark, source), "pizza_id")
    return counts_with_names.selectExpr(
        "pizza_id", "pizza_name", "count AS delivered_count"
    )


def pizzas_by_customer_and_type(spark: SparkSession, source: Source) -> DataFrame:
    """Count ordered pizzas by customer and menu item, regardless of delivery status."""
    counts = (
        clean.read_pizzas(spark, source)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "pizza_id")
        .count()
    )
    counts_with_names = join_dimension(counts, read_menu(spark, source), "pizza_id")
    return counts_with_names.selectExpr(
        "customer_id", "pizza_id", "pizza_name", "count AS quantity"
    )


def largest_delivered_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return the delivered order with the most pizzas, breaking ties by lowest order ID."""
    order_sizes = clean.read_deliveries(spark, source).select("order_id", "pizza_count")
    return top_n(order_sizes, [desc("pizza_count"), "order_id"], 1)


def delivery_net_revenue(
    spark: SparkSession,
    source: Source,
    *,
    premium_pizza: str = "Smokehouse",
    premium_price: int = 12,
    standard_price: int = 10,
    price_per_extra: int = 1,
    pay_per_km: Decimal = Decimal("0.30"),
) -> DataFrame:
    """Return one row of delivered pizza revenue, without and with charges for extras, and net of runner pay.

    Runners are paid for every completed run, even one with no matching order. Net revenue assumes extras are free.
    """
    price = when(col("pizza_name") == premium_pizza, premium_price).otherwise(
        standard_price
    )
    delivered_pizzas = clean.read_pizzas_with_delivery_status(spark, source).filter(
        "delivered"
    )
    sales = join_dimension(
        delivered_pizzas, read_menu(spark, source), "pizza_id"
    ).select(
        price.alias("price"), (size("extras") * price_per_extra).alias("surcharge")
    )
    distances = (
        clean.read_runs(spark, source)
        .filter(clean.DELIVERED_CONDITION)
        .select("exact_km")
    )
    totals = sales.unionByName(distances, allowMissingColumns=True).agg(
        expr("coalesce(sum(price), 0) AS total_revenue"),
        expr("coalesce(sum(price + surcharge), 0) AS revenue_with_extras"),
        (expr("coalesce(sum(exact_km), 0)") * pay_per_km).alias("pay"),
    )
    return totals.select(
        "total_revenue",
        "revenue_with_extras",
        to_money("pay").alias("total_runner_pay"),
        to_money("total_revenue - pay").alias("net_revenue"),
    )
