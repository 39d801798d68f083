"""Each subscriber's current plan, computed from the stream of plan changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tallyloom.plans.subscriptions.changes import KNOWN_PLAN, plan_name
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.stored import VersionedTable
from tallyloom.streaming.runtime import (
    start_append_stream,
    backfill,
    start_upsert_stream,
)

SUBSCRIBERS_SCHEMA = """
    customer_id bigint, plan_id int, plan_name string, plan_since date, first_seen date, change_count bigint"""


def get_current_plans_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(
        spark,
        f"{output_dir}/subscriptions/current_plans",
        SUBSCRIBERS_SCHEMA,
        key=["customer_id"],
    )


def start_current_plans(
    changes: DataFrame, output_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert each subscriber's latest plan by start date, regardless of arrival order, and quarantine unknown plans."""
    subscribers_df = (
        changes.filter(KNOWN_PLAN)
        .groupBy("customer_id")
        .agg(
            expr("max(struct(start_date AS plan_since, plan_id)) AS latest"),
            expr("min(start_date) AS first_seen"),
            expr("count(*) AS change_count"),
        )
        .select("*", "latest.*", plan_name("latest.plan_id").alias("plan_name"))
    )
    rejected_df = changes.filter(f"({KNOWN_PLAN}) IS NOT TRUE")
    return [
        start_upsert_stream(
            subscribers_df,
            get_current_plans_table(changes.sparkSession, output_dir),
            interval,
        ),
        start_append_stream(
            rejected_df, f"{output_dir}/subscriptions/rejected_changes", interval
        ),
    ]


def stream_current_plans(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the current plans table from the stored plan changes and return its contents."""
    output_dir = output_dir or new_scratch_path(spark, "current-plans")
    backfill(
        spark, data_dir, ["subscriptions"], start_current_plans, batches, output_dir
    )
    return get_current_plans_table(spark, output_dir).read()
