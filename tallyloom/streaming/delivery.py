"""Order-to-pickup wait times computed from the streams of pizza orders and delivery runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.dates import seconds_between
from tallyloom.operators.skew import get_shuffle_partitions
from tallyloom.plans.delivery.clean import DELIVERED_CONDITION, parse_runs
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.streaming.runtime import (
    start_append_stream,
    backfill,
    preaggregate_duplicates,
)

MAX_WAIT_HOURS = 6
PICKUPS_SCHEMA = """
    order_id bigint, pizza_id bigint, runner_id bigint, order_time timestamp_ntz,
    pickup_time timestamp_ntz, wait_seconds bigint"""


def get_pickups_path(output_dir: str) -> str:
    return f"{output_dir}/delivery/order_pickups"


def start_order_pickups(
    pizzas: DataFrame, runs: DataFrame, output_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Join each pizza to every completed run that picked up its order within six hours, and append the matches.

    Either side may arrive first. State size dominates the cost of the stream-stream join, so duplicate runs are
    pre-aggregated into one row, as are pizzas with the same order and day in the same Arrow batch. Even a hot key
    therefore sends few rows to its join task. The matches are then repartitioned and exploded across many tasks.
    """
    valid_pizzas_df = pizzas.dropna(subset=["order_id", "order_time"]).select(
        "order_id", "pizza_id", "order_time"
    )
    orders_df = preaggregate_duplicates(
        valid_pizzas_df.withColumn("order_day", to_date("order_time")),
        keys=["order_id", "order_day"],
    )

    completed_runs_df = (
        parse_runs(runs)
        .filter(DELIVERED_CONDITION)
        .dropna(subset=["order_id", "pickup_time"])
    )
    min_order_time = f"pickup_time - INTERVAL {MAX_WAIT_HOURS} HOURS"
    pickups_df = (
        preaggregate_duplicates(
            completed_runs_df.select("order_id", "runner_id", "pickup_time")
        )
        .withColumnRenamed("copies", "runs")
        .withColumn(
            "order_day",
            expr(
                f"explode(array_distinct(array(date(pickup_time), date({min_order_time}))))"
            ),
        )
    )

    run_columns = ["order_id", "runner_id", "pickup_time"]
    pizzas_expr = "arrays_zip(pizza_id, order_time, copies)"
    pizzas_in_window_expr = f"filter({pizzas_expr}, pizza -> pizza.order_time BETWEEN {min_order_time} AND pickup_time)"
    matches_df = (
        orders_df.join(pickups_df, ["order_id", "order_day"])
        .withColumn("taken", expr(pizzas_in_window_expr))
        .filter("size(taken) > 0")
        .selectExpr(
            *run_columns,
            "taken.pizza_id",
            "taken.order_time",
            "taken.copies",
            "explode(sequence(1, runs))",
        )
        .repartition(get_shuffle_partitions(pizzas.sparkSession))
        .selectExpr(*run_columns, f"inline({pizzas_expr})")
        .withColumn("wait", seconds_between("order_time", "pickup_time"))
        .selectExpr("*", "explode(sequence(1, copies)) AS copy")
        .selectExpr(
            "order_id",
            "pizza_id",
            "runner_id",
            "order_time",
            "pickup_time",
            "bigint(wait) AS wait_seconds",
        )
    )
    return [start_append_stream(matches_df, get_pickups_path(output_dir), interval)]


def stream_order_pickups(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill order pickups from the stored pizza orders and delivery runs and return all matches."""
    output_dir = output_dir or new_scratch_path(spark, "order-pickups")
    backfill(
        spark,
        data_dir,
        ["pizza_orders", "delivery_runs"],
        start_order_pickups,
        batches,
        output_dir,
    )
    return spark.read.schema(PICKUPS_SCHEMA).parquet(get_pickups_path(output_dir))
