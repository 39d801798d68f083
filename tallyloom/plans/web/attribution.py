"""Attribute purchases to the campaigns whose ad clicks preceded them.

A hot cookie can have thousands of purchases, each with thousands of clicks in its lookback window, so clicks are never
joined to purchases. Instead, each cookie's clicks are numbered chronologically, which makes a purchase's touchpoints a
contiguous range. Each purchase emits a delta at both ends of its range, and a running total of the deltas gives each
click's credit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tallyloom.operators.intervals import join_periods
from tallyloom.operators.running import with_running_totals
from tallyloom.plans.web.events import (
    AD_CLICK,
    NO_CAMPAIGN_ID,
    PURCHASE,
    read_campaigns,
    read_events,
)
from tallyloom.sources.scratch import materialize, new_scratch_path
from tallyloom.sources.tables import Source
from tallyloom.sources.warehouse import CatalogTable

NO_CLICK_ID = -2
CREDIT_COLUMNS = ("first_click", "last_click", "shared_credit")
ATTRIBUTION_SCHEMA = """
    campaign_id bigint, campaign_name string, first_click bigint, last_click bigint, shared_credit double"""
# Tie-break order for equal timestamps, which makes both bounds of the lookback window inclusive.
OPENS, CLICK, CLOSES = range(3)


def compute_click_credits(events: DataFrame, window_hours: int) -> DataFrame:
    """Return first-click, last-click and linear credit by click `event_time`, which is null if there was no click."""
    bounds_sql = (
        f"event_time - INTERVAL {window_hours} HOURS, {OPENS}, event_time, {CLOSES}"
    )
    purchases = events.filter(f"event_type = {PURCHASE}").groupBy(
        "cookie_id", "visit_id"
    )
    bounds = purchases.agg(F.min("event_time").alias("event_time")).selectExpr(
        "cookie_id", "visit_id", f"stack(2, {bounds_sql}) AS (event_time, kind)"
    )
    clicks = events.filter(f"event_type = {AD_CLICK}").distinct()
    timeline = materialize(
        bounds.union(clicks.select("cookie_id", "visit_id", "event_time", lit(CLICK)))
    )
    click_counter = {"number": expr(f"int(kind = {CLICK})")}
    numbered = materialize(
        with_running_totals(
            timeline, ["cookie_id"], ["event_time", "kind"], click_counter
        )
    )

    # Use decimals so that the positive and negative deltas cancel exactly.
    share = "CAST(try_divide(CAST(1 AS decimal(13,12)), CAST(last - before AS decimal(12,0))) AS decimal(26,25))"
    click_ranges = (
        numbered.filter(f"kind != {CLICK}")
        .groupBy("cookie_id", "visit_id")
        .agg(expr("min(number) AS before"), expr("max(number) AS last"))
        .withColumn("share", expr(share))
    )
    # Click number 0 is a sentinel for purchases with no clicks.
    deltas = click_ranges.selectExpr(
        "cookie_id",
        """stack(3, IF(last > before, before + 1, 0), 1, 0, share,
                    IF(last > before, last, 0), 0, 1, NULL,
                    last + 1, 0, 0, -share) AS (number, first_click, last_click, step)""",
    )
    click_times = numbered.filter(f"kind = {CLICK}").select(
        "cookie_id", "number", "event_time"
    )
    sums = [F.sum(name).alias(name) for name in ("first_click", "last_click", "step")]
    by_click = deltas.unionByName(click_times, allowMissingColumns=True).groupBy(
        "cookie_id", "number"
    )
    click_deltas = materialize(
        by_click.agg(F.max("event_time").alias("event_time"), *sums)
    )
    credited = with_running_totals(
        click_deltas, ["cookie_id"], ["number"], {"shared_credit": F.col("step")}
    )
    credit = expr("IF(number = 0, CAST(first_click AS decimal(13,0)), shared_credit)")
    return (
        credited.withColumn("shared_credit", credit)
        .filter("shared_credit > 0")
        .select("event_time", *CREDIT_COLUMNS)
    )


def campaign_attribution_job(
    spark: SparkSession,
    source: Source,
    *,
    window_hours: int = 720,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite and return the table of first-click, last-click and linear attribution per campaign.

    Only the first purchase per visit and cookie counts. Its touchpoints are that cookie's deduplicated ad clicks, from
    any visit, in the `window_hours` up to the purchase. A click is assigned to the campaign with the smallest id active
    at the time, or else to 'No Campaign'. Purchases without touchpoints are assigned to 'No Click', so each credit
    column sums to the total number of purchases.
    """
    events = read_events(spark, source)
    sums = [expr(f"coalesce(sum({col}), 0) AS {col}") for col in CREDIT_COLUMNS]
    credits_by_time = (
        compute_click_credits(events, window_hours).groupBy("event_time").agg(*sums)
    )
    campaign = f"""CASE WHEN event_time IS NULL THEN struct({NO_CLICK_ID}L AS campaign_id, 'No Click' AS campaign_name)
        WHEN campaign_id IS NULL THEN struct({NO_CAMPAIGN_ID}L AS campaign_id, 'No Campaign' AS campaign_name)
        ELSE struct(campaign_id, campaign_name) END"""
    totals = (
        join_periods(
            credits_by_time,
            read_campaigns(spark, source),
            "event_time",
            sample_from=events,
        )
        .groupBy("event_time", *CREDIT_COLUMNS)
        .agg(expr(f"min({campaign}) AS campaign"))
        .groupBy("campaign.campaign_id", "campaign.campaign_name")
        .agg(*sums)
    )
    path = f"{output_dir or new_scratch_path(spark, 'attribution')}/web/campaign_attribution"
    return CatalogTable(spark, path, ATTRIBUTION_SCHEMA).replace(totals)
