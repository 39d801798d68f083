"""Web traffic reports: users, events, page activity and conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit

from tallyloom.functions.dates import month_label, month_start
from tallyloom.functions.numbers import percentage, ratio
from tallyloom.functions.text import decode
from tallyloom.operators.breakdowns import with_total
from tallyloom.operators.intervals import join_periods
from tallyloom.operators.skew import join_dimension, join_many_to_many
from tallyloom.plans.web.events import (
    EVENT_NAMES,
    PAGE_VIEW,
    PURCHASE,
    read_campaigns,
    event_counts,
    read_events,
    read_pages,
    read_users,
)
from tallyloom.plans.web.visit_log import transform_visits
from tallyloom.sources.tables import Source, publish_view


def web_event_detail_view(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the `web_event_detail` view: events with a known type and page, enriched with user and campaign.

    An event appears once per combination of user with its cookie and campaign active at the time.
    """
    known_events = read_events(spark, source).filter(
        col("event_type").isin(*EVENT_NAMES)
    )
    with_pages = join_dimension(known_events, read_pages(spark, source), "page_id")
    with_users = join_many_to_many(with_pages, read_users(spark, source), "cookie_id")
    detail = join_periods(
        with_users, read_campaigns(spark, source), "event_time"
    ).select(
        "visit_id",
        "user_id",
        "cookie_id",
        "sequence_number",
        "event_time",
        decode("event_type", EVENT_NAMES).alias("event_name"),
        "page_name",
        "product_category",
        "product_id",
        "campaign_name",
    )
    return publish_view(detail, "web_event_detail")


def web_user_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return a one-row summary of registered users, active users, active cookies and cookies per active user.

    A user is active if their cookie appears in the log. A cookie shared by two users is one active cookie,
    but counts toward both users in the per-user average.
    """
    seen_cookies = (
        read_events(spark, source)
        .select("cookie_id")
        .distinct()
        .withColumn("seen", lit(True))
    )
    by_user = join_dimension(
        read_users(spark, source), seen_cookies, "cookie_id", "left"
    ).groupBy("user_id")
    active_cookies = by_user.agg(
        expr("collect_set(cookie_id) FILTER (WHERE seen) AS cookies")
    )
    return active_cookies.selectExpr(
        "posexplode_outer(cookies) AS (place, cookie_id)"
    ).agg(
        expr("count_if(place IS NULL OR place = 0) AS total_users"),
        expr("count_if(place = 0) AS active_users"),
        expr("count(DISTINCT cookie_id) AS active_cookies"),
        ratio("count(cookie_id)", "count_if(place = 0)").alias(
            "cookies_per_active_user"
        ),
    )


def web_events_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Count the events of each known type."""
    counts = (
        read_events(spark, source)
        .filter(col("event_type").isin(*EVENT_NAMES))
        .groupBy("event_type")
        .count()
    )
    event_name = decode("event_type", EVENT_NAMES).alias("event_name")
    return counts.select("event_type", event_name, expr("count AS event_count"))


def page_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return each known page's event counts by type, rank by views and product category totals."""
    counts = read_events(spark, source).groupBy("page_id").agg(*event_counts())
    category_total = "IF(product_category IS NULL, NULL, sum({}) OVER (PARTITION BY product_category))"
    # The window functions process only one row per page.
    return (
        read_pages(spark, source)
        .drop("product_id")
        .join(counts, "page_id")
        .selectExpr(
            "*", "row_number() OVER (ORDER BY page_views DESC, page_id) AS view_rank"
        )
        .selectExpr(
            "*",
            f"{category_total.format('page_views')} AS category_views",
            f"{category_total.format('cart_adds')} AS category_cart_adds",
        )
    )


def visit_conversion_by_month(
    spark: SparkSession,
    source: Source,
    *,
    checkout_page: str = "Checkout",
    layers_dir: str | None = None,
) -> DataFrame:
    """Return visit counts by start month and overall, with purchase and checkout abandonment rates.

    If `layers_dir` is given, the bucketed visit log stored there is read and only monthly counts are shuffled.
    """
    checkout_pages = (
        read_pages(spark, source)
        .filter(col("page_name") == checkout_page)
        .select("page_id", "page_name")
    )

    def compute_visit_outcomes(events: DataFrame, _in_one_task: bool) -> DataFrame:
        return (
            join_dimension(events, checkout_pages, "page_id", "left")
            .groupBy("visit_id")
            .agg(
                month_label("min(event_time)").alias("period"),
                expr(f"bool_or(event_type = {PURCHASE}) AS purchased"),
                expr(
                    f"bool_or(event_type = {PAGE_VIEW} AND page_name IS NOT NULL) AS saw_checkout"
                ),
            )
        )

    visits = transform_visits(spark, source, layers_dir, compute_visit_outcomes)
    counts = (
        with_total(visits, "period", "all")
        .groupBy("period")
        .agg(
            expr("count(purchased) AS unique_visits"),
            expr("count_if(purchased) AS purchase_visits"),
            expr(
                "count_if(saw_checkout AND NOT purchased) AS checkout_no_purchase_visits"
            ),
        )
    )
    return counts.withColumns(
        {
            "pct_visits_with_purchase": percentage("purchase_visits", "unique_visits"),
            "pct_checkout_no_purchase": percentage(
                "checkout_no_purchase_visits", "unique_visits"
            ),
        }
    )


def approx_unique_visitors(
    spark: SparkSession, source: Source, *, precision: int = 14
) -> DataFrame:
    """Estimate distinct cookies and visits per page, by month and overall.

    HyperLogLog sketches of 2 ** `precision` buckets (14 gives an error near 0.8%) are built per month
    and merged for the overall estimate, so no cookie or visit id is ever shuffled.
    """
    sketches = (
        read_events(spark, source)
        .groupBy("page_id", month_start("event_time").alias("month"))
        .agg(
            expr("count(*) AS events"),
            expr(f"hll_sketch_agg(xxhash64(cookie_id), {precision}) AS cookies"),
            expr(f"hll_sketch_agg(xxhash64(visit_id), {precision}) AS visits"),
        )
    )
    return (
        sketches.withColumn("period", explode(array(month_label("month"), lit("all"))))
        .groupBy("page_id", "period")
        .agg(
            expr("sum(events) AS event_count"),
            expr("hll_sketch_estimate(hll_union_agg(cookies)) AS approx_cookies"),
            expr("hll_sketch_estimate(hll_union_agg(visits)) AS approx_visits"),
        )
    )
