"""Order value metrics from large, separate order header and line item tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyloom.sources.tables import Source, read_table


def order_value_by_nation(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count, discounted revenue and average order value per customer nation.

    Only line items with finite amounts are included. Rows are pre-aggregated before each join (by order, customer
    and nation), so join keys are unique on both sides and a large order or customer cannot cause skew.
    """
    sum_exprs = [
        expr("sum(total_orders) AS total_orders"),
        expr("sum(total_revenue) AS total_revenue"),
    ]
    by_order = (
        read_table(spark, source, "lineitem")
        # Spark treats NaN as greater than infinity, so this filter drops both.
        .filter(
            "abs(l_extendedprice) < double('inf') AND abs(l_discount) < double('inf')"
        )
        .groupBy(expr("l_orderkey AS o_orderkey"))
        .agg(
            expr("1 AS total_orders"),
            expr("sum(l_extendedprice * (1 - l_discount)) AS total_revenue"),
        )
    )
    by_customer = (
        by_order.join(read_table(spark, source, "orders"), "o_orderkey")
        .groupBy(expr("o_custkey AS c_custkey"))
        .agg(*sum_exprs)
    )
    by_nation = (
        by_customer.join(read_table(spark, source, "customer"), "c_custkey")
        .groupBy(expr("c_nationkey AS n_nationkey"))
        .agg(*sum_exprs)
    )
    return by_nation.join(
        read_table(spark, source, "nation"), "n_nationkey"
    ).selectExpr(
        "n_nationkey",
        "n_name",
        "total_orders",
        "total_revenue",
        "total_revenue / total_orders AS avg_order_value",
    )
