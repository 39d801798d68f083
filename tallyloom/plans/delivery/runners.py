"""Reports on the wait times, distances and speeds of delivery runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyloom.functions.dates import week_start
from tallyloom.functions.numbers import mean, percentage, ratio, row_ratio
from tallyloom.plans.delivery import clean
from tallyloom.plans.delivery.clean import DELIVERED_CONDITION
from tallyloom.sources.tables import Source

DURATION_RANGE = (
    "max(duration_minutes) - min(duration_minutes) AS duration_range_minutes"
)


def delivery_report_job(spark: SparkSession, source: Source) -> DataFrame:
    """Return each delivery with its wait time, speed, pizza count and valid rating.

    The job publishes the clean layer as the views `pizza_orders_clean`, `run_details` and
    `delivered_run_details`, and builds the report from `delivered_run_details` only.
    """
    clean.publish_clean_layer(spark, source)
    return build_delivery_report(spark.table("delivered_run_details"))


def build_delivery_report(delivered_runs: DataFrame) -> DataFrame:
    """Build the report from the clean layer's delivered runs, excluding those with no matching order."""
    return delivered_runs.filter("pizza_count IS NOT NULL").select(
        "customer_id",
        "order_id",
        "runner_id",
        expr("IF(rating BETWEEN 1 AND 5, rating, NULL) AS rating"),
        "order_time",
        "pickup_time",
        row_ratio("wait_seconds", "60", 1).alias("order_to_pickup_minutes"),
        expr("duration_minutes AS delivery_duration_minutes"),
        _speed_kmh().alias("avg_speed_kmh"),
        expr("pizza_count AS total_pizzas"),
    )


def runner_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each runner's success rate and, over completed runs, mean wait time, mean distance and duration range."""
    measures = ("wait_seconds", "exact_km", "duration_minutes")
    return (
        clean.read_runs_with_orders(spark, source)
        .filter("runner_id IS NOT NULL")
        .withColumns(
            {
                name: expr(f"IF({DELIVERED_CONDITION}, {name}, NULL)")
                for name in measures
            }
        )
        .groupBy("runner_id")
        .agg(
            expr("count(*) AS total_assigned"),
            expr(f"count_if({DELIVERED_CONDITION}) AS successful"),
            percentage(f"count_if({DELIVERED_CONDITION})", "count(*)", 1).alias(
                "success_pct"
            ),
            _mean_wait_minutes().alias("avg_pickup_minutes"),
            mean("exact_km", 1).alias("avg_distance_km"),
            expr(DURATION_RANGE),
        )
    )


def prep_time_by_order_size(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean minutes from order to pickup, grouped by the number of pizzas in the order."""
    by_order_size = clean.read_deliveries(spark, source).groupBy("pizza_count")
    return by_order_size.agg(
        expr("count(*) AS deliveries"), _mean_wait_minutes().alias("avg_prep_minutes")
    )


def prep_time_model(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a linear regression of wait minutes on order size and return it as one row. Negative waits are excluded."""
    nonzero_variance_sql = "min(minutes) < max(minutes) AND min(pizzas) < max(pizzas)"
    return (
        clean.read_deliveries(spark, source)
        .filter("wait_seconds >= 0")
        .selectExpr("pizza_count AS pizzas", "double(wait_seconds) / 60 AS minutes")
        .selectExpr(
            "count(*) AS observations",
            "regr_intercept(minutes, pizzas) AS intercept_minutes",
            "regr_slope(minutes, pizzas) AS minutes_per_pizza",
            f"IF({nonzero_variance_sql}, regr_r2(minutes, pizzas), NULL) AS r_squared",
        )
    )


def delivery_speeds(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the speed of every completed run, to help detect implausible distances and durations."""
    completed_runs = clean.read_runs(spark, source).filter(DELIVERED_CONDITION)
    return completed_runs.select(
        "runner_id",
        "order_id",
        "distance_km",
        "duration_minutes",
        _speed_kmh().alias("speed_kmh"),
    )


def delivery_duration_range(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the minimum, maximum and range of completed run durations, in minutes."""
    completed_runs = clean.read_runs(spark, source).filter(DELIVERED_CONDITION)
    return completed_runs.selectExpr(
        "min(duration_minutes) AS shortest_minutes",
        "max(duration_minutes) AS longest_minutes",
        DURATION_RANGE,
    )


def customer_delivery_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean delivery distance per customer. Each run counts once, regardless of its pizza count."""
    by_customer = (
        clean.read_deliveries(spark, source)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
    )
    return by_customer.agg(
        expr("count(*) AS deliveries"), mean("exact_km", 1).alias("avg_distance_km")
    )


def runner_starts_by_week(
    spark: SparkSession, source: Source, *, first_weekday: str = "Friday"
) -> DataFrame:
    """Count new runners per week. There is no runners table, so the first pickup is used as the start date.

    Pickups without an order time are excluded, because a mistyped year cannot be detected without it.
    """
    first_pickups = (
        clean.read_runs_with_orders(spark, source)
        .dropna(subset=["runner_id", "pickup_time", "order_time"])
        .groupBy("runner_id")
        .agg(F.min("pickup_time").alias("first_pickup"))
    )
    week = week_start("first_pickup", first_weekday).alias("week_start")
    return first_pickups.groupBy(week).agg(expr("count(*) AS runners_started"))


def _speed_kmh() -> Column:
    return ratio("exact_km * 60", "duration_minutes", 1)


def _mean_wait_minutes() -> Column:
    return ratio("sum(wait_seconds)", "count(wait_seconds) * 60", 1)
