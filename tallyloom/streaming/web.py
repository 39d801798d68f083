"""Live visit totals and campaign traffic computed from the stream of web events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.dates import hour_start
from tallyloom.operators.intervals import join_periods
from tallyloom.plans.web.events import (
    CART_ADD,
    NO_CAMPAIGN_ID,
    PAGE_VIEW,
    PURCHASE,
    read_campaigns,
    event_counts,
)
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.stored import VersionedTable
from tallyloom.streaming.runtime import (
    backfill,
    preaggregate_duplicates,
    start_upsert_stream,
)

VISITS_SCHEMA = """
    visit_id string, visit_start_time timestamp_ntz, visit_end_time timestamp_ntz,
    event_count bigint, page_views bigint, cart_adds bigint, outcome string"""
TRAFFIC_SCHEMA = """
    hour_start timestamp_ntz, campaign_id bigint, event_count bigint, page_views bigint,
    cart_adds bigint, purchase_events bigint, impressions bigint, ad_clicks bigint"""
SEQUENCE_NUMBERS_PER_BUCKET = 256


def get_live_visits_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output_dir}/web/live_visits", VISITS_SCHEMA, key=["visit_id"]
    )


def start_visit_totals(
    events: DataFrame, output_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Deduplicate events and upsert one row per visit with its time range, counts and current outcome.

    Deduplication co-locates a visit's events so that they are partially aggregated before the second shuffle.
    To limit skew, a hot visit is spread across tasks by cookie and a salt of the event hour and sequence number bucket.
    State is partitioned by this salt, so the job can resume from a checkpoint only if its definition is unchanged.
    """
    salt = F.hash(
        hour_start("event_time"),
        expr(f"sequence_number div {SEQUENCE_NUMBERS_PER_BUCKET}"),
    )
    outcome = f"""CASE WHEN bool_or(event_type = {PURCHASE}) THEN 'purchased'
                       WHEN bool_or(event_type = {CART_ADD}) THEN 'abandoned'
                       ELSE 'browsed' END"""
    visits_df = (
        preaggregate_duplicates(events)
        .drop("copies")
        .withColumn("stretch", salt)
        .repartition("visit_id", "cookie_id", "stretch")
        .dropDuplicates()
        .groupBy("visit_id")
        .agg(
            expr("min(event_time) AS visit_start_time"),
            expr("max(event_time) AS visit_end_time"),
            expr("count(*) AS event_count"),
            expr(f"count_if(event_type = {PAGE_VIEW}) AS page_views"),
            expr(f"count_if(event_type = {CART_ADD}) AS cart_adds"),
            expr(outcome).alias("outcome"),
        )
    )
    return [
        start_upsert_stream(
            visits_df,
            get_live_visits_table(events.sparkSession, output_dir),
            interval,
            own_partitioning=True,
        )
    ]


def stream_visit_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the live visits table from the stored web events and return its contents."""
    output_dir = output_dir or new_scratch_path(spark, "visit-totals")
    backfill(spark, data_dir, ["web_events"], start_visit_totals, batches, output_dir)
    return get_live_visits_table(spark, output_dir).read()


def get_campaign_traffic_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(
        spark,
        f"{output_dir}/web/campaign_traffic",
        TRAFFIC_SCHEMA,
        key=["hour_start", "campaign_id"],
    )


def start_campaign_traffic(
    events: DataFrame,
    running_campaigns: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Upsert event counts per hour and active campaign (-1 if none). Late events update their event-time hour."""
    hourly_traffic_df = (
        join_periods(events, running_campaigns, "event_time")
        .fillna({"campaign_id": NO_CAMPAIGN_ID})
        .groupBy(hour_start("event_time").alias("hour_start"), "campaign_id")
        .agg(expr("count(*) AS event_count"), *event_counts())
    )
    return [
        start_upsert_stream(
            hourly_traffic_df,
            get_campaign_traffic_table(events.sparkSession, output_dir),
            interval,
        )
    ]


def stream_campaign_traffic(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the hourly campaign traffic table from the stored web events and return its contents."""
    output_dir = output_dir or new_scratch_path(spark, "campaign-traffic")
    start_job = partial(
        start_campaign_traffic, running_campaigns=read_campaigns(spark, data_dir)
    )
    backfill(spark, data_dir, ["web_events"], start_job, batches, output_dir)
    return get_campaign_traffic_table(spark, output_dir).read()
