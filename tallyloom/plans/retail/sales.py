"""Clothing sales reports by product, hierarchy level and date range.

If `layers_dir` is set, reports read the product details stored there instead of traversing the hierarchy.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr

from tallyloom.functions.dates import day_start
from tallyloom.functions.numbers import from_cents, percentage, ratio
from tallyloom.operators.breakdowns import stack_breakdowns
from tallyloom.operators.ranking import get_top_rows_per_group, top_n
from tallyloom.operators.skew import join_dimension
from tallyloom.plans.retail.catalogue import (
    load_product_dimension,
    build_product_hierarchy,
    select_products,
)
from tallyloom.plans.retail.lines import (
    DISCOUNT_CENTS,
    amount_sums,
    basket_lines,
    customer_type,
)
from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import Source, publish_view

log = logging.getLogger(__name__)


def retail_sales_detail_view(
    spark: SparkSession, source: Source, *, layers_dir: str | None = None
) -> DataFrame:
    """Publish the `retail_sales_detail` view: basket lines and their amounts, joined to the product dimension."""
    products = load_product_dimension(spark, source, layers_dir).drop("price")
    enriched_lines = join_dimension(basket_lines(spark, source), products, "prod_id")
    view = enriched_lines.select(
        "txn_id",
        "start_txn_time",
        "member",
        "prod_id",
        "product_name",
        "category_name",
        "segment_name",
        "style_name",
        "qty",
        expr("price AS listed_price"),
        "discount",
        from_cents(DISCOUNT_CENTS).alias("discount_amount"),
        from_cents("net_cents").alias("net_revenue"),
    )
    return publish_view(view, "retail_sales_detail")


def retail_monthly_report_job(
    spark: SparkSession,
    source: Source,
    *,
    start: date = date(2021, 1, 1),
    end: date = date(2021, 1, 31),
    layers_dir: str | None = None,
) -> DataFrame:
    """Report sales from `start` to `end` (both dates inclusive): overall, by product and by membership status."""
    if end < start:
        raise ValueError(f"The period ends on {end}, before it starts on {start}.")
    log.info("Retail report for %s through %s", start, end)
    txn_time = col("start_txn_time")
    lines = basket_lines(spark, source).filter(
        (txn_time >= day_start(start)) & (txn_time < day_start(end + timedelta(1)))
    )

    group_keys = ["report_section", "label"]
    transactions = lines.groupBy("txn_id").agg(customer_type(), *amount_sums())
    sections = {"High Level": ["'all'"], "Membership": ["customer_type"]}
    summary = (
        stack_breakdowns(transactions, group_keys, sections, keep=transactions.columns)
        .groupBy(group_keys)
        .agg(*amount_sums(), expr("count(*) AS transactions"))
    )
    by_product = (
        lines.groupBy("prod_id")
        .agg(*amount_sums(), expr("count(DISTINCT txn_id) AS transactions"))
        .join(load_product_dimension(spark, source, layers_dir), "prod_id")
        .selectExpr("*", "'Product' AS report_section", "string(prod_id) AS label")
    )
    return summary.unionByName(by_product, allowMissingColumns=True).select(
        *group_keys,
        "segment_name",
        "category_name",
        "total_qty",
        "gross_revenue",
        from_cents("net_cents").alias("net_revenue"),
        from_cents(DISCOUNT_CENTS).alias("total_discount"),
        "transactions",
        ratio("net_cents", "transactions * 100").alias("avg_revenue_per_txn"),
    )


def top_sellers(
    spark: SparkSession,
    source: Source,
    *,
    count: int = 3,
    layers_dir: str | None = None,
) -> DataFrame:
    """Return the top `count` products by gross revenue, plus the best sellers by quantity per Segment and Category."""
    product_sales = _aggregate_product_totals(spark, source).join(
        load_product_dimension(spark, source, layers_dir), "prod_id"
    )
    top_overall = top_n(product_sales, [desc("gross_revenue"), "prod_id"], count)

    scopes = {
        "segment": ["segment_id", "segment_name"],
        "category": ["category_id", "category_name"],
    }
    sales_by_scope = stack_breakdowns(
        product_sales,
        ["scope", "group_id", "group_name"],
        scopes,
        keep=product_sales.columns,
    )
    top_per_group = get_top_rows_per_group(
        sales_by_scope.filter("group_id IS NOT NULL"),
        ["scope", "group_id"],
        [desc("total_qty")],
    )

    combined = top_per_group.drop("group_id").unionByName(
        top_overall.selectExpr("*", "'overall' AS scope", "'all' AS group_name")
    )
    return combined.select(
        "scope", "prod_id", "group_name", "style_name", "total_qty", "gross_revenue"
    )


def product_tree_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up sales through the product hierarchy, with each node's share of its parent's net revenue.

    For root nodes, the denominator is the net revenue of all lines, including those with no matching product.
    """
    product_totals = materialize(_aggregate_product_totals(spark, source))
    paths = select_products(build_product_hierarchy(spark, source)).selectExpr(
        "id AS prod_id", "path"
    )
    node_totals = (
        product_totals.join(paths, "prod_id")
        .selectExpr("*", "posexplode(reverse(path)) AS (depth, entry)")
        .groupBy("entry.id", "entry.parent_id", "entry.kind", "entry.name", "depth")
        .agg(*amount_sums())
    )
    parent_totals = node_totals.selectExpr(
        "id AS above_id", "net_cents AS parent_cents"
    )
    denominator = coalesce(
        "parent_cents", product_totals.agg(F.sum("net_cents")).scalar()
    )
    with_parent_totals = node_totals.join(
        parent_totals, expr("parent_id = above_id"), "left"
    ).withColumn("whole", denominator)
    return with_parent_totals.select(
        "id",
        "parent_id",
        "kind",
        "name",
        "depth",
        "total_qty",
        from_cents("net_cents").alias("net_revenue"),
        from_cents(DISCOUNT_CENTS).alias("total_discount"),
        percentage("net_cents", "whole").alias("pct_of_parent_revenue"),
    )


def _aggregate_product_totals(spark: SparkSession, source: Source) -> DataFrame:
    return basket_lines(spark, source).groupBy("prod_id").agg(*amount_sums())
