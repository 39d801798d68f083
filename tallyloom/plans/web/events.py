"""Event types and readers for the web event log and its lookup tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyloom.sources.tables import Source, read_lookup, read_table

PAGE_VIEW, CART_ADD, PURCHASE, AD_IMPRESSION, AD_CLICK = range(1, 6)

# Display name for each event type code.
EVENT_NAMES = {
    PAGE_VIEW: "Page View",
    CART_ADD: "Add to Cart",
    PURCHASE: "Purchase",
    AD_IMPRESSION: "Ad Impression",
    AD_CLICK: "Ad Click",
}
# Maps each report column to the event type it counts.
COUNT_COLUMNS = {
    "page_views": PAGE_VIEW,
    "cart_adds": CART_ADD,
    "purchase_events": PURCHASE,
    "impressions": AD_IMPRESSION,
    "ad_clicks": AD_CLICK,
}
NO_CAMPAIGN_ID = -1


def event_counts() -> list[Column]:
    """Return aggregate expressions that count the events of each type."""
    return [
        expr(f"count_if(event_type = {code}) AS {name}")
        for name, code in COUNT_COLUMNS.items()
    ]


def read_events(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "web_events")


def read_users(spark: SparkSession, source: Source) -> DataFrame:
    """Read registered users. Each has one cookie, but a cookie may belong to several users or to none."""
    return read_table(spark, source, "web_users").select("user_id", "cookie_id")


def read_pages(spark: SparkSession, source: Source) -> DataFrame:
    return read_lookup(spark, source, "page").selectExpr(
        "id AS page_id",
        "name AS page_name",
        "category AS product_category",
        "item_no AS product_id",
    )


def read_product_pages(spark: SparkSession, source: Source) -> DataFrame:
    products = read_pages(spark, source).filter("product_id IS NOT NULL")
    return products.selectExpr(
        "page_id", "product_id", "page_name AS product_name", "product_category"
    )


def read_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """Read campaigns, active between the timestamps `start_date` and `end_date` inclusive. They may overlap."""
    campaigns = read_lookup(spark, source, "campaign")
    return campaigns.selectExpr(
        "id AS campaign_id", "name AS campaign_name", "start_date", "end_date"
    )
