"""Visit metrics for registered users, including the impact of campaigns and ads.

A visit is the set of events for one visit id and one user. Users who share a cookie have the same visits, so
visits are aggregated per cookie first, then either joined to the cookie's users or weighted by their count.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from tallyloom.functions.numbers import percentage, ratio
from tallyloom.operators.intervals import join_periods, with_period_flag
from tallyloom.operators.lists import concat_ordered_text
from tallyloom.operators.ranking import top_n
from tallyloom.operators.skew import join_dimension, join_many_to_many
from tallyloom.plans.web.events import (
    CART_ADD,
    NO_CAMPAIGN_ID,
    read_campaigns,
    event_counts,
    read_events,
    read_product_pages,
    read_users,
)
from tallyloom.sources.monthly import MonthlyPartitionedTable
from tallyloom.sources.scratch import materialize, new_scratch_path
from tallyloom.sources.tables import Source

PURCHASED = "purchase_events > 0"
HAS_CART = "cart_adds > 0"
ABANDONED = f"{HAS_CART} AND NOT {PURCHASED}"

SUMMARY_SCHEMA = """
    user_id bigint, visit_id string, visit_start_time timestamp_ntz, page_views bigint, cart_adds bigint,
    purchase int, campaign_name string, impression bigint, click bigint, cart_products string"""


def visit_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per visit and campaign active at its start, with event counts and cart products in event order."""
    events = read_events(spark, source)
    products = read_product_pages(spark, source).filter("product_name IS NOT NULL")
    cart_adds = join_dimension(
        events.filter(f"event_type = {CART_ADD}"), products, "page_id"
    )
    carts = concat_ordered_text(
        cart_adds, "visit_id", "sequence_number", "page_id", "product_name", ", "
    )

    # Materialize so that both joins sample hot keys from the visits instead of rescanning the events.
    cookie_visits = materialize(_aggregate_cookie_visits(events))
    with_carts = join_dimension(cookie_visits, carts, "visit_id", "left")
    visits = join_many_to_many(
        with_carts, read_users(spark, source), "cookie_id", sample_from=cookie_visits
    )
    return _join_campaigns(visits, spark, source).selectExpr(
        "user_id",
        "visit_id",
        "visit_start_time",
        "page_views",
        "cart_adds",
        f"int({PURCHASED}) AS purchase",
        "campaign_name",
        "impressions AS impression",
        "ad_clicks AS click",
        "product_name AS cart_products",
    )


def get_visit_summary_table(
    spark: SparkSession, output_dir: str
) -> MonthlyPartitionedTable:
    path = f"{output_dir}/web/visit_summary"
    return MonthlyPartitionedTable(
        spark,
        path,
        SUMMARY_SCHEMA,
        "visit_start_time",
        order=["user_id", "visit_start_time"],
    )


def web_visit_summary_job(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the visit summary table and return its rows."""
    table = get_visit_summary_table(
        spark, output_dir or new_scratch_path(spark, "visit-summary")
    )
    return table.replace(visit_summary(spark, source))


def campaign_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return traffic, click-through, purchases and cart abandonment by campaign active at visit start, or none."""
    totals = (
        _join_campaigns(_build_weighted_visits(spark, source), spark, source)
        .withColumn(
            "campaign_name",
            expr("IF(campaign_id IS NULL, 'No Campaign', campaign_name)"),
        )
        .fillna({"campaign_id": NO_CAMPAIGN_ID})
        .groupBy("campaign_id", "campaign_name")
        .agg(
            _weighted_sum("1").alias("total_visits"),
            _weighted_sum("cart_adds").alias("total_cart_adds"),
            _weighted_sum("impressions").alias("total_impressions"),
            _weighted_sum("ad_clicks").alias("total_clicks"),
            _weighted_sum(PURCHASED).alias("total_purchases"),
            _weighted_sum(ABANDONED).alias("visits_abandoned"),
            _weighted_sum(HAS_CART).alias("visits_with_cart"),
        )
    )
    return totals.withColumns(
        {
            "click_through_rate_pct": percentage("total_clicks", "total_impressions"),
            "purchase_rate_pct": percentage("total_purchases", "total_visits"),
            "abandonment_rate_pct": percentage("visits_abandoned", "visits_with_cart"),
            "avg_cart_adds_per_visit": ratio("total_cart_adds", "total_visits"),
        }
    ).drop("visits_with_cart")


def campaign_cart_abandonment(spark: SparkSession, source: Source) -> DataFrame:
    """Compare cart abandonment during and outside campaign periods. Each visit is counted once."""
    visits = _build_weighted_visits(spark, source)
    flagged = with_period_flag(
        visits, read_campaigns(spark, source), "visit_start_time", "promoted"
    )
    return flagged.groupBy(
        expr("IF(promoted, 'Campaign Period', 'No Campaign') AS period")
    ).agg(
        _weighted_sum("cart_adds").alias("total_cart_adds"),
        _weighted_sum(ABANDONED).alias("visits_abandoned"),
        percentage(_weighted_sum(ABANDONED), _weighted_sum(HAS_CART)).alias(
            "abandonment_rate_pct"
        ),
    )


def ad_exposure_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Return purchase rate and visit activity by ad exposure: impression and click, impression only, or none."""
    exposure = """CASE WHEN impressions = 0 THEN 'No Impression'
                       WHEN ad_clicks = 0 THEN 'Impression, No Click'
                       ELSE 'Impression + Click' END"""
    return (
        _build_weighted_visits(spark, source)
        .groupBy(expr(exposure).alias("user_group"))
        .agg(
            _weighted_sum("1").alias("visits"),
            _weighted_sum(PURCHASED).alias("purchases"),
            percentage(_weighted_sum(PURCHASED), _weighted_sum("1")).alias(
                "purchase_rate_pct"
            ),
            ratio(_weighted_sum("cart_adds"), _weighted_sum("1")).alias(
                "avg_cart_adds"
            ),
            ratio(_weighted_sum("page_views"), _weighted_sum("1")).alias(
                "avg_page_views"
            ),
        )
    )


def top_engaged_users(
    spark: SparkSession, source: Source, *, count: int = 10
) -> DataFrame:
    """Return the top users by cart adds, for retargeting. Ties are broken by the lowest user id."""
    cookie_totals = (
        _aggregate_cookie_visits(read_events(spark, source))
        .groupBy("cookie_id")
        .agg(
            expr("count(*) AS total_visits"),
            expr("sum(page_views) AS total_page_views"),
            expr("sum(cart_adds) AS total_cart_adds"),
            expr(f"count_if({PURCHASED}) AS total_purchases"),
            expr("sum(impressions) AS total_impressions"),
            expr("sum(ad_clicks) AS total_ad_clicks"),
        )
    )
    engagement = join_dimension(
        read_users(spark, source), cookie_totals, "cookie_id"
    ).drop("cookie_id")
    return top_n(engagement, [desc("total_cart_adds"), "user_id"], count)


def _aggregate_cookie_visits(events: DataFrame) -> DataFrame:
    return events.groupBy("visit_id", "cookie_id").agg(
        expr("min(event_time) AS visit_start_time"), *event_counts()
    )


def _join_campaigns(
    visits: DataFrame, spark: SparkSession, source: Source
) -> DataFrame:
    event_times = read_events(spark, source).selectExpr(
        "event_time AS visit_start_time"
    )
    return join_periods(
        visits,
        read_campaigns(spark, source),
        "visit_start_time",
        sample_from=event_times,
    )


def _build_weighted_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Return visits for registered cookies, with the cookie's user count as the weight column `users`."""
    events = read_events(spark, source)
    user_counts = (
        read_users(spark, source).groupBy("cookie_id").agg(expr("count(*) AS users"))
    )
    return join_dimension(
        _aggregate_cookie_visits(events), user_counts, "cookie_id", sample_from=events
    )


def _weighted_sum(measure: str) -> Column:
    """Sum a count or a boolean condition over visits, weighted by `users`."""
    return expr(f"sum(users * bigint({measure}))")
