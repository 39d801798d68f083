"""Loyalty scheme reports: points and member behaviour before and after joining."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, expr, when

from tallyloom.functions.numbers import from_cents, mean, mean_of_ratios, ratio
from tallyloom.operators.skew import join_dimension
from tallyloom.plans.restaurant.tables import (
    read_customers,
    read_dishes,
    read_members,
    read_order_lines,
    read_priced_lines,
)
from tallyloom.sources.tables import Source

POINTS_PER_UNIT_SPENT = 10
BONUS_CATEGORY = "Sushi"
BONUS_MULTIPLIER = 2
DEFAULT_TIER = "Silver"


def customer_spend_and_points(
    spark: SparkSession, source: Source, *, bonus_category: str = BONUS_CATEGORY
) -> DataFrame:
    """Return days visited, lifetime spend and points for every customer with an order, registered or not."""
    lines_df = join_dimension(
        read_order_lines(spark, source),
        read_dishes(spark, source),
        "product_id",
        "left",
    )
    totals_df = (
        lines_df.withColumn("cents", expr("coalesce(price_cents * quantity, 0)"))
        .groupBy("customer_id")
        .agg(
            count_distinct("order_date").alias("days_visited"),
            from_cents("sum(cents)").alias("total_spent"),
            _total_points(col("category") == bonus_category),
        )
    )
    enriched_df = totals_df.join(read_customers(spark, source), "customer_id", "left")
    return enriched_df.select(
        "customer_id", "first_name", "days_visited", "total_spent", "total_points"
    )


def member_points(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = date(2023, 6, 30),
    welcome_days: int = 7,
    bonus_category: str = BONUS_CATEGORY,
) -> DataFrame:
    """Return the points each member earned from their join date through `cutoff`.

    Every dish earns the bonus during the first `welcome_days`, including the join date. The welcome
    and category bonuses do not stack.
    """
    earns_bonus = (datediff("order_date", "join_date") < welcome_days) | (
        col("category") == bonus_category
    )
    lines_df = read_priced_lines(spark, source).filter(col("order_date") <= cutoff)
    eligible_df = join_dimension(
        lines_df, read_members(spark, source), "customer_id"
    ).filter("order_date >= join_date")
    return eligible_df.groupBy("customer_id").agg(_total_points(earns_bonus))


def pre_membership_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Return total items and spend before the join date, for members who ordered before joining."""
    return (
        _read_member_lines(spark, source)
        .filter("order_date < join_date")
        .groupBy("customer_id")
        .agg(
            F.sum("quantity").alias("total_items"),
            from_cents("sum(cents)").alias("total_spent"),
        )
    )


def loyalty_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compare average order count and order value before and after joining, weighting members equally."""
    period = expr(
        "IF(order_date < join_date, 'pre_membership', 'post_membership')"
    ).alias("period")
    return (
        _read_member_lines(spark, source)
        .groupBy("customer_id", period)
        .agg(
            count_distinct("order_id").alias("orders"),
            from_cents("sum(cents)").alias("spent"),
        )
        .groupBy("period")
        .agg(
            count("*").alias("num_customers"),
            mean("orders").alias("avg_orders_per_customer"),
            mean_of_ratios("spent", "orders").alias("avg_order_value"),
        )
    )


def loyalty_tier_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return lifetime revenue per loyalty tier, treating registered non-members as a separate tier."""
    revenue_df = (
        read_priced_lines(spark, source)
        .groupBy("customer_id")
        .agg(F.sum("cents").alias("cents"))
    )
    tier = expr(
        f"IF(join_date IS NULL, 'Not a Member', coalesce(tier, '{DEFAULT_TIER}'))"
    ).alias("tier")
    return (
        revenue_df.join(read_customers(spark, source), "customer_id")
        .groupBy(tier)
        .agg(
            count("*").alias("num_customers"),
            from_cents("sum(cents)").alias("total_revenue"),
        )
        .withColumn("avg_revenue_per_customer", ratio("total_revenue", "num_customers"))
    )


def dishes_around_joining(spark: SparkSession, source: Source) -> DataFrame:
    """Return known dishes from each member's last order date before joining and first on or after joining."""
    lines_df = read_order_lines(spark, source).select(
        "order_item_id", "customer_id", "order_date", "product_id"
    )
    nearest_dates_df = (
        join_dimension(lines_df, read_members(spark, source), "customer_id")
        .groupBy("customer_id")
        .agg(
            expr("max(order_date) FILTER (WHERE order_date < join_date) AS before"),
            expr("min(order_date) FILTER (WHERE order_date >= join_date) AS after"),
        )
        .unpivot("customer_id", ["before", "after"], "side", "order_date")
    )
    nearest_lines_df = join_dimension(
        lines_df, nearest_dates_df, ["customer_id", "order_date"]
    )
    matched_df = join_dimension(
        nearest_lines_df, read_dishes(spark, source), "product_id"
    )
    return matched_df.select(
        "order_item_id", "customer_id", "side", "order_date", "product_name"
    )


def member_order_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Return every order with a membership flag, ranking each member's orders since joining by date.

    Orders on the same date share a rank, so ranks are computed from daily counts and joined back. This
    limits each window partition to one row per date, regardless of the member's order volume.
    """
    lines_df = read_order_lines(spark, source).select(
        "customer_id", "order_id", "order_date"
    )
    # The join below implies this filter on only one branch. Applying it to both lets them reuse the same shuffle.
    orders_df = lines_df.filter(
        "customer_id IS NOT NULL AND order_date IS NOT NULL"
    ).distinct()
    cumulative_window = Window.partitionBy("customer_id").orderBy("order_date")
    daily_ranks_df = (
        orders_df.groupBy("customer_id", "order_date")
        .count()
        .join(read_members(spark, source), "customer_id")
        .filter("order_date >= join_date")
        .select(
            "customer_id",
            "order_date",
            (F.sum("count").over(cumulative_window) - col("count") + 1).alias("rank"),
        )
    )
    return join_dimension(
        orders_df,
        daily_ranks_df,
        ["customer_id", "order_date"],
        "left",
        sample_from=lines_df,
    ).selectExpr(
        "customer_id",
        "order_id",
        "order_date",
        "IF(rank IS NULL, 'N', 'Y') AS is_member_order",
        "rank AS member_order_rank",
    )


def _read_member_lines(spark: SparkSession, source: Source) -> DataFrame:
    return join_dimension(
        read_priced_lines(spark, source), read_members(spark, source), "customer_id"
    )


def _total_points(earns_bonus: Column) -> Column:
    rate = when(earns_bonus, POINTS_PER_UNIT_SPENT * BONUS_MULTIPLIER).otherwise(
        POINTS_PER_UNIT_SPENT
    )
    return from_cents(F.sum(col("cents") * rate)).alias("total_points")
