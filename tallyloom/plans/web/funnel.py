"""Product funnel from view to purchase. A purchase covers every product added to the cart in the same visit.

If `layers_dir` is given, the reports read the product funnel stored there instead of the web log.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tallyloom.functions.numbers import mean_of_ratios, percentage
from tallyloom.operators.breakdowns import ensure_group, stack_breakdowns
from tallyloom.operators.ranking import get_top_rows_per_group, top_n
from tallyloom.operators.skew import join_dimension
from tallyloom.plans.web.events import (
    CART_ADD,
    PAGE_VIEW,
    PURCHASE,
    read_events,
    read_product_pages,
)
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.tables import Source
from tallyloom.sources.warehouse import CatalogTable

STAGES = ("views", "cart_adds", "abandoned", "purchases")


def product_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """For each product page in the log, count the visits that viewed, added, abandoned and purchased the product."""
    counts = (
        _aggregate_product_visits(spark, source)
        .groupBy("page_id")
        .agg(
            expr("count_if(viewed) AS views"),
            expr("count_if(times_added > 0) AS cart_adds"),
            expr("count_if(times_added > 0 AND NOT purchased) AS abandoned"),
            expr("count_if(times_added > 0 AND purchased) AS purchases"),
        )
    )
    return read_product_pages(spark, source).join(counts, "page_id")


def category_funnel(products: DataFrame) -> DataFrame:
    """Sum the product funnel counts by category."""
    return products.groupBy("product_category").agg(
        *(F.sum(stage).alias(stage) for stage in STAGES)
    )


def get_product_funnel_table(spark: SparkSession, output_dir: str) -> CatalogTable:
    return CatalogTable(spark, f"{output_dir}/web/product_funnel", order=["page_id"])


def get_category_funnel_table(spark: SparkSession, output_dir: str) -> CatalogTable:
    return CatalogTable(
        spark, f"{output_dir}/web/category_funnel", order=["product_category"]
    )


def web_funnel_job(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the product and category funnel tables and return the product rows."""
    output_dir = output_dir or new_scratch_path(spark, "funnel")
    products = get_product_funnel_table(spark, output_dir).replace(
        product_funnel(spark, source)
    )
    get_category_funnel_table(spark, output_dir).replace(category_funnel(products))
    return products


def category_funnel_rates(
    spark: SparkSession, source: Source, *, layers_dir: str | None = None
) -> DataFrame:
    """Return funnel counts per category and overall, with conversion rates averaged across products."""
    keys = ["scope", "product_category"]
    scopes = {"category": ["coalesce(product_category, 'unknown')"], "total": ["'all'"]}
    products = stack_breakdowns(
        _load_product_funnel(spark, source, layers_dir), keys, scopes, keep=STAGES
    )
    return (
        ensure_group(products, scope="total", product_category="all")
        .groupBy(keys)
        .agg(
            *(expr(f"coalesce(sum({stage}), 0) AS {stage}") for stage in STAGES),
            mean_of_ratios("100 * cart_adds", "views").alias("avg_view_to_cart_pct"),
            mean_of_ratios("100 * purchases", "cart_adds").alias(
                "avg_cart_to_purchase_pct"
            ),
        )
    )


def funnel_leaders(
    spark: SparkSession, source: Source, *, layers_dir: str | None = None
) -> DataFrame:
    """Return the top product per funnel metric. Rates are compared after rounding; ties go to the smaller page id."""
    metrics = {
        "Most Views": ["views"],
        "Most Cart Adds": ["cart_adds"],
        "Most Purchases": ["purchases"],
        "Abandonment Rate": [percentage("abandoned", "cart_adds")],
        "View To Purchase": [percentage("purchases", "views")],
    }
    products = _load_product_funnel(spark, source, layers_dir)
    unpivoted = stack_breakdowns(
        products, ["metric", "value"], metrics, keep=["page_id", "product_name"]
    )
    leaders = get_top_rows_per_group(
        unpivoted.filter("value IS NOT NULL"), ["metric"], [desc("value"), "page_id"]
    )
    return leaders.selectExpr(
        "metric",
        "page_id",
        "product_name",
        "CAST(value AS decimal(18,2)) AS metric_value",
    )


def top_purchased_products(
    spark: SparkSession, source: Source, *, count: int = 3
) -> DataFrame:
    """Return the most purchased products. Unlike in the funnel, a product added twice in a visit counts twice."""
    purchased = _aggregate_product_visits(spark, source).filter(
        "purchased AND times_added > 0"
    )
    units = purchased.groupBy("page_id").agg(expr("sum(times_added) AS purchase_count"))
    product_units = (
        read_product_pages(spark, source)
        .select("page_id", "product_name")
        .join(units, "page_id")
    )
    return top_n(
        product_units, [desc("purchase_count"), "page_id"], count, rank="purchase_rank"
    )


def _load_product_funnel(
    spark: SparkSession, source: Source, layers_dir: str | None
) -> DataFrame:
    return (
        get_product_funnel_table(spark, layers_dir).read()
        if layers_dir
        else product_funnel(spark, source)
    )


def _aggregate_product_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per visit and product page, with `viewed`, `times_added` and a visit-level `purchased` flag.

    Non-product pages share one row with a null `page_id`, so each window partition is bounded by the product count.
    """
    products = read_product_pages(spark, source).selectExpr(
        "page_id", "page_id AS product_page"
    )
    return (
        join_dimension(read_events(spark, source), products, "page_id", "left")
        .filter(f"product_page IS NOT NULL OR event_type = {PURCHASE}")
        .groupBy("visit_id", expr("product_page AS page_id"))
        .agg(
            expr(f"bool_or(event_type = {PAGE_VIEW}) AS viewed"),
            expr(f"count_if(event_type = {CART_ADD}) AS times_added"),
            expr(f"bool_or(event_type = {PURCHASE}) AS purchased"),
        )
        .withColumn(
            "purchased", F.max("purchased").over(Window.partitionBy("visit_id"))
        )
    )
