"""Daily storage required per node, and the amount transferred in by customer reassignments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    struct,
)

from tallyloom.operators.intervals import join_effective_period
from tallyloom.plans.bank.movements import read_signed_transactions
from tallyloom.plans.bank.nodes import UNASSIGNED, read_node_periods
from tallyloom.sources.scratch import materialize, new_scratch_path
from tallyloom.sources.tables import Source
from tallyloom.sources.warehouse import CatalogTable

NODE_KEY = ["region_id", "node_id"]


def compute_node_storage(txns: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute daily storage per node as a running total of deltas, avoiding a row per customer per day.

    Each change adds the customer's new storage to their current node and subtracts the old from their previous node.
    """
    first_day, last_day = (
        lit(day).cast("date")
        for day in txns.agg(F.min("txn_date"), F.max("txn_date")).first()
    )
    period_bounds = periods.selectExpr(
        "customer_id", "explode(array(start_date, end_date + 1)) AS day"
    )
    changes = txns.selectExpr(
        "customer_id", "txn_date AS day", "signed_amount"
    ).unionByName(
        period_bounds.filter(col("day").between(first_day, last_day)),
        allowMissingColumns=True,
    )
    daily_changes = materialize(
        changes.groupBy("customer_id", "day").agg(
            F.sum("signed_amount").alias("amount")
        )
    )

    # Each window partition has at most one row per day. The balance is null until a customer's first transaction.
    customer_window, node_window = (
        Window.partitionBy(*keys).orderBy("day") for keys in (["customer_id"], NODE_KEY)
    )
    customer_states = (
        join_effective_period(daily_changes, periods, "customer_id", "day", NODE_KEY)
        .fillna(UNASSIGNED, subset=NODE_KEY)
        .withColumn("balance", F.sum("amount").over(customer_window))
        .filter("balance IS NOT NULL")
        .withColumns({"node": struct(*NODE_KEY), "held": expr("greatest(balance, 0)")})
        .withColumns(
            {
                f"{name}_before": lag(name).over(customer_window)
                for name in ("node", "held")
            }
        )
    )
    deltas_sql = """stack(2, node, 1, held, IF(node != node_before, held, 0), node_before, -1, -held_before, 0L)
                 AS (node, customers, held, arrived)"""
    return (
        customer_states.selectExpr("day", deltas_sql)
        .filter("node IS NOT NULL")
        .groupBy("day", "node")
        .agg(*(F.sum(name).alias(name) for name in ("customers", "held", "arrived")))
        .select("*", "node.*")
        .withColumns(
            {name: F.sum(name).over(node_window) for name in ("customers", "held")}
        )
        .withColumn(
            "unchanged_until", coalesce(lead("day").over(node_window) - 1, last_day)
        )
        .filter("customers > 0")
        .withColumn("listed", explode(sequence("day", "unchanged_until")))
        .selectExpr(
            "listed AS day",
            *NODE_KEY,
            "customers AS customer_count",
            "held AS storage_gb",
            "IF(listed = day, arrived, 0) AS moved_in_gb",
        )
    )


def node_storage_job(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the table of daily customer counts, storage and inbound transfers per node.

    Customers are counted from their first transaction through the last date in the data, at 1 GB per unit of
    positive balance. On days not covered by any of their periods, they are reported under region and node -1.
    """
    table = CatalogTable(
        spark,
        f"{output_dir or new_scratch_path(spark, 'node-storage')}/bank/node_storage",
    )
    return table.replace(
        compute_node_storage(
            read_signed_transactions(spark, source), read_node_periods(spark, source)
        )
    )
