"""Clean layer over the pizza shop's two manually entered source tables, used by all delivery reports.

`pizza_orders` has one row per pizza and `delivery_runs` has one row per delivery attempt.
Neither has a primary key, all columns are nullable, and duplicate rows represent separate pizzas or runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, expr

from tallyloom.functions.dates import parse_timestamp, seconds_between
from tallyloom.functions.text import (
    null_if_blank,
    parse_decimal,
    parse_id_list,
    parse_int,
)
from tallyloom.operators.running import with_row_numbers
from tallyloom.operators.skew import join_dimension, with_match_flag
from tallyloom.sources.tables import Source, publish_view, read_table

TOPPING_LIST_COLUMNS = ("exclusions", "extras")
DELIVERED_CONDITION = "cancellation IS NULL"
DELIVERED_KNOWN_ORDER_CONDITION = f"{DELIVERED_CONDITION} AND pizza_count IS NOT NULL"
PUBLISHED_RUN_COLUMNS = (
    "order_id",
    "runner_id",
    "pickup_time",
    "distance_km",
    "duration_minutes",
    "cancellation",
)


def parse_pizzas(raw_pizzas: DataFrame) -> DataFrame:
    """Parse `exclusions` and `extras` into arrays of topping numbers, empty when there are none."""
    return raw_pizzas.withColumns(
        {name: parse_id_list(name) for name in TOPPING_LIST_COLUMNS}
    )


def parse_runs(raw_runs: DataFrame) -> DataFrame:
    """Parse raw runs into typed columns. `distance_km` is for display; calculations use `exact_km` (scale 18)."""
    return raw_runs.withColumns(
        {
            "pickup_time": parse_timestamp("pickup_time"),
            "distance_km": parse_decimal("distance", "decimal(18,3)"),
            "exact_km": parse_decimal("distance", "decimal(33,18)"),
            "duration_minutes": parse_int("duration"),
            "cancellation": null_if_blank("cancellation"),
        }
    ).drop("distance", "duration")


def read_pizzas(spark: SparkSession, source: Source) -> DataFrame:
    return parse_pizzas(read_table(spark, source, "pizza_orders"))


def read_runs(spark: SparkSession, source: Source) -> DataFrame:
    return parse_runs(read_table(spark, source, "delivery_runs"))


def aggregate_orders(pizzas: DataFrame) -> DataFrame:
    """Aggregate to one row per order with its pizza count, using the minimum customer ID and order time on conflict."""
    return (
        pizzas.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("order_time").alias("order_time"),
            count("*").alias("pizza_count"),
        )
    )


def join_runs_to_orders(runs: DataFrame, pizzas: DataFrame) -> DataFrame:
    """Left join runs to their orders and add `wait_seconds`, the time from order to pickup.

    Runners sometimes enter the previous year, so a pickup in the year before its order is shifted forward one year.
    """
    joined = join_dimension(runs, aggregate_orders(pizzas), "order_id", "left")
    corrected_pickup = expr(
        "IF(year(pickup_time) = year(order_time) - 1, pickup_time + INTERVAL 1 YEAR, pickup_time)"
    )
    wait_seconds = seconds_between("order_time", "pickup_time")
    return joined.withColumn("pickup_time", corrected_pickup).withColumn(
        "wait_seconds", wait_seconds
    )


def read_runs_with_orders(spark: SparkSession, source: Source) -> DataFrame:
    return join_runs_to_orders(read_runs(spark, source), read_pizzas(spark, source))


def read_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Read the non-cancelled runs that have a matching order."""
    return read_runs_with_orders(spark, source).filter(DELIVERED_KNOWN_ORDER_CONDITION)


def read_pizzas_with_delivery_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per pizza, flagged `delivered` if its order has at least one non-cancelled run."""
    return with_match_flag(
        read_pizzas(spark, source),
        read_runs(spark, source).filter(DELIVERED_CONDITION),
        "order_id",
        "delivered",
    )


def pizza_orders_clean(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the view `pizza_orders_clean`: each pizza with a `row_id` and its topping lists as arrays.

    Row IDs are assigned by sorting on all raw columns, so they are deterministic across reruns. Empty
    topping lists become null.
    """
    sort_columns = (
        "order_id",
        "order_time",
        "customer_id",
        "pizza_id",
        *TOPPING_LIST_COLUMNS,
    )
    raw_pizzas = read_table(spark, source, "pizza_orders")
    numbered_pizzas = parse_pizzas(
        with_row_numbers(
            raw_pizzas, [asc_nulls_last(name) for name in sort_columns], "row_id"
        )
    )
    clean_pizzas = numbered_pizzas.withColumns(
        {name: expr(f"nullif({name}, array())") for name in TOPPING_LIST_COLUMNS}
    )
    return publish_view(clean_pizzas, "pizza_orders_clean")


def delivery_runs_clean(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the parsed runs as the view `delivery_runs_clean`, and the non-cancelled runs as `delivered_runs`."""
    clean_runs = read_runs_with_orders(spark, source).select(*PUBLISHED_RUN_COLUMNS)
    publish_view(clean_runs.filter(DELIVERED_CONDITION), "delivered_runs")
    return publish_view(clean_runs, "delivery_runs_clean")


def publish_clean_layer(spark: SparkSession, source: Source) -> None:
    """Publish the views `pizza_orders_clean`, `run_details` and, of the uncancelled runs, `delivered_run_details`.

    The details are the columns of `delivery_runs_clean`, the rating, the unrounded distance, the wait, and
    what the clean pizzas say about the run's order.
    """
    publish_view(
        join_runs_to_orders(
            read_runs(spark, source), pizza_orders_clean(spark, source)
        ),
        "run_details",
    )
    publish_view(
        spark.table("run_details").filter(DELIVERED_CONDITION), "delivered_run_details"
    )
