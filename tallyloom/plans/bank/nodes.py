"""History of customer assignments to storage nodes. Period start and end dates are both inclusive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit, struct

from tallyloom.functions.dates import month_start
from tallyloom.functions.numbers import ratio
from tallyloom.operators.breakdowns import with_total
from tallyloom.operators.intervals import join_effective_period
from tallyloom.operators.skew import join_dimension, join_many_to_many
from tallyloom.plans.bank.movements import (
    SIGNED_AMOUNT_SQL,
    read_daily_net_changes,
    read_transactions,
)
from tallyloom.sources.scratch import materialize, new_scratch_path
from tallyloom.sources.stored import VersionedTable
from tallyloom.sources.tables import Source, publish_view, read_lookup, read_table

# Sentinel end date for a current (open-ended) period.
OPEN_END_DATE = "DATE '9999-12-31'"
UNASSIGNED = -1
ALL_REGIONS = -1

HISTORY_SCHEMA = """
    customer_id bigint NOT NULL, start_date date NOT NULL, end_date date NOT NULL,
    region_id bigint NOT NULL, node_id int NOT NULL"""


def read_node_periods(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "customer_nodes")


def read_regions(spark: SparkSession, source: Source) -> DataFrame:
    return read_lookup(spark, source, "region").selectExpr(
        "id AS region_id", "name AS region_name"
    )


def bank_customer_summary_view(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the view `bank_customer_summary`: transactions with signed amounts and the customer's current node.

    Customers with no current period in a known region are excluded. For customers with several,
    each transaction appears once per period.
    """
    current_periods = read_node_periods(spark, source).filter(
        f"end_date = {OPEN_END_DATE}"
    )
    transactions_with_nodes = join_many_to_many(
        read_transactions(spark, source), current_periods, "customer_id"
    )
    summary = join_dimension(
        transactions_with_nodes, read_regions(spark, source), "region_id"
    ).selectExpr(
        "customer_id",
        "region_name",
        "node_id",
        "start_date AS node_start",
        "end_date AS node_end",
        "txn_date",
        "txn_type",
        "txn_amount",
        f"{SIGNED_AMOUNT_SQL} AS signed_amount",
    )
    return publish_view(summary, "bank_customer_summary")


def node_reallocation_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize nodes, customers and closed-period durations per known region, plus a total row over all periods."""
    # Source region IDs are never null, so null can mark the total row until the final select.
    periods = with_total(read_node_periods(spark, source), "region_id", None)
    customer_counts = periods.groupBy("region_id").agg(
        expr("count(DISTINCT customer_id) AS customer_count")
    )
    # Durations are whole days, so exact percentiles need only a count per duration.
    duration_stats = (
        periods.groupBy(
            "region_id",
            "node_id",
            expr(f"datediff(nullif(end_date, {OPEN_END_DATE}), start_date) AS days"),
        )
        .count()
        .groupBy("region_id")
        .agg(
            expr("count(DISTINCT node_id) AS node_count"),
            ratio(
                "sum(days * count)", "sum(count) FILTER (WHERE days IS NOT NULL)"
            ).alias("avg_reallocation_days"),
            expr("percentile(days, array(0.5, 0.8, 0.95), count) AS percentiles"),
        )
        .withColumnRenamed("region_id", "measured_region")
    )
    return (
        customer_counts.join(duration_stats, expr("region_id <=> measured_region"))
        .join(
            read_regions(spark, source).withColumn("known", lit(True)),
            "region_id",
            "left",
        )
        .filter("known OR region_id IS NULL")
        .selectExpr(
            f"coalesce(region_id, {ALL_REGIONS}) AS region_id",
            "IF(known, region_name, 'all') AS region_name",
            "node_count",
            "customer_count",
            "avg_reallocation_days",
            "percentiles[0] AS median_days",
            "percentiles[1] AS p80_days",
            "percentiles[2] AS p95_days",
        )
    )


def node_period_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers whose history has reversed periods, overlaps, gaps, or zero or multiple current periods.

    Each valid (non-reversed) period is compared with the latest end date of the preceding valid periods.
    Periods with the same start date are aggregated together, since all but the first must overlap.
    """
    periods_by_start = (
        read_node_periods(spark, source)
        .groupBy("customer_id", "start_date")
        .agg(
            expr("count(*) AS periods"),
            expr(f"count_if(end_date = {OPEN_END_DATE}) AS open"),
            expr("count_if(end_date >= start_date) AS sound"),
            expr("max(end_date) FILTER (WHERE end_date >= start_date) AS last_end"),
        )
    )
    preceding = (
        Window.partitionBy("customer_id")
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods_by_start.withColumn(
            "days_later", datediff("start_date", F.max("last_end").over(preceding))
        )
        .groupBy("customer_id")
        .agg(
            expr("sum(periods) AS periods"),
            expr("sum(open) AS current_periods"),
            expr("sum(periods - sound) AS reversed_periods"),
            expr(
                "sum(IF(days_later <= 0, sound, greatest(sound - 1, 0))) AS overlap_count"
            ),
            expr("count_if(sound > 0 AND days_later > 1) AS gap_count"),
        )
        .filter(
            "current_periods != 1 OR reversed_periods + overlap_count + gap_count > 0"
        )
    )


def transactions_by_node_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate transactions by month, region and node, using the customer's node as of the transaction date.

    Each transaction is counted once. Those not covered by any period are reported under region and node -1.
    """
    node_key = ["region_id", "node_id"]
    daily_changes = materialize(read_daily_net_changes(spark, source))
    return (
        join_effective_period(
            daily_changes,
            read_node_periods(spark, source),
            "customer_id",
            "txn_date",
            node_key,
        )
        .fillna(UNASSIGNED, subset=node_key)
        .groupBy(month_start("txn_date").alias("month"), *node_key)
        .agg(
            expr("sum(txn_count) AS txn_count"),
            expr("count(DISTINCT customer_id) AS customer_count"),
            expr("sum(net_amount) AS net_amount"),
        )
    )


def node_history_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(
        spark,
        f"{output_dir}/bank/node_history",
        HISTORY_SCHEMA,
        key=["customer_id", "start_date"],
    )


def merge_node_reassignments(history: VersionedTable, reassignments: DataFrame) -> None:
    """Merge node reassignments into an SCD Type 2 history where each period ends the day before the next starts.

    Same-day conflicts resolve to the highest (region_id, node_id), so late or duplicate records are safe.
    Only the affected customers' periods are recomputed, and only new or changed periods are upserted.
    """
    reassignments = reassignments.select(
        "customer_id", "start_date", "region_id", "node_id"
    )
    affected_periods = history.read().join(
        reassignments.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    period_starts = (
        affected_periods.withColumn(
            "stored", struct("end_date", "region_id", "node_id")
        )
        .unionByName(reassignments, allowMissingColumns=True)
        .groupBy("customer_id", "start_date")
        .agg(
            expr("max(struct(region_id, node_id)) AS node"),
            expr("max(stored) AS stored"),
        )
    )
    end_date_sql = f"coalesce(lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) - 1, {OPEN_END_DATE})"
    periods = period_starts.selectExpr(
        "customer_id", "start_date", f"{end_date_sql} AS end_date", "node.*", "stored"
    )
    history.upsert(
        periods.filter("stored IS DISTINCT FROM struct(end_date, region_id, node_id)")
    )


def node_history_merge(
    spark: SparkSession,
    source: Source,
    *,
    split_date: date = date(2020, 3, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Load reassignments before `split_date` into the node history table, merge in the rest, and return the table."""
    history = node_history_table(
        spark, output_dir or new_scratch_path(spark, "node-history")
    )
    reassignments = read_node_periods(spark, source)
    merge_node_reassignments(
        history, reassignments.filter(col("start_date") < split_date)
    )
    merge_node_reassignments(
        history, reassignments.filter(col("start_date") >= split_date)
    )
    return history.read()
