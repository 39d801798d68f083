"""Jobs that report from the stored layers and update them incrementally as new rows arrive."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tallyloom.functions.dates import day_start, parse_short_date
from tallyloom.functions.numbers import from_cents, to_money, percentage
from tallyloom.plans.maintenance.funnel_upkeep import update_funnels
from tallyloom.plans.maintenance.parallel import for_each_table
from tallyloom.plans.maintenance.refresh import targets
from tallyloom.plans.maintenance.reporting import CONTROL_TOTALS, get_funnel_sources
from tallyloom.plans.maintenance.upkeep import INCREMENTAL_UPDATERS
from tallyloom.plans.retail.catalogue import load_product_dimension
from tallyloom.plans.retail.lines import basket_lines
from tallyloom.plans.web.funnel import get_product_funnel_table
from tallyloom.plans.web.visits import get_visit_summary_table
from tallyloom.plans.weekly_sales.impact import weekly_sales_impact_job
from tallyloom.sources.scratch import materialize, new_scratch_path
from tallyloom.sources.tables import Source, read_table
from tallyloom.sources.warehouse import get_or_create_namespace

log = logging.getLogger(__name__)

REPORT_LAYERS = [
    "clean_weekly_sales",
    "product_funnel",
    "visit_summary",
    "product_details",
]


def layer_reports(spark: SparkSession, source: Source, *, layers_dir: str) -> DataFrame:
    """Build four KPI reports from the stored layers and basket lines, each giving `amount` as a percentage of `base`.

    The reports are sales after versus before the packaging change by region, cart abandonment rate
    by category, visit conversion rate by campaign, and each category's share of net revenue.
    """
    sales_impact = weekly_sales_impact_job(spark, source, layers_dir=layers_dir).filter(
        "dimension = 'region'"
    )
    product_revenue = (
        basket_lines(spark, source)
        .groupBy("prod_id")
        .agg(from_cents("sum(net_cents)").alias("revenue"))
    )
    category_revenue = (
        product_revenue.join(
            load_product_dimension(spark, source, layers_dir).fillna(
                {"category_name": "unknown"}
            ),
            "prod_id",
            "left",
        )
        .groupBy("category_name")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("total", expr("sum(revenue) OVER ()"))
        .filter("category_name IS NOT NULL")
    )
    funnel = get_product_funnel_table(spark, layers_dir).read()
    visits = get_visit_summary_table(spark, layers_dir).read()
    reports = [
        _aggregate_report(
            "sales_impact",
            sales_impact,
            "dimension_value",
            "after_sales",
            "before_sales",
        ),
        _aggregate_report(
            "cart_abandonment",
            funnel,
            "coalesce(product_category, 'unknown')",
            "abandoned",
            "cart_adds",
        ),
        _aggregate_report(
            "campaign_purchases",
            visits,
            "coalesce(campaign_name, 'No Campaign')",
            "purchase",
            "1",
        ),
        _aggregate_report(
            "category_revenue", category_revenue, "category_name", "revenue", "total"
        ),
    ]
    return reduce(DataFrame.union, reports).withColumn(
        "pct", percentage("amount", "base")
    )


def stored_layer_reports_job(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the sales, funnel, visit and product layers, and build the four KPI reports from them."""
    output_dir = output_dir or new_scratch_path(spark, "layers")
    refresh_targets = targets(spark, source, output_dir)
    for_each_table(
        spark,
        lambda name: refresh_targets[name].table.replace(refresh_targets[name].build()),
        REPORT_LAYERS,
    )
    return layer_reports(spark, source, layers_dir=output_dir)


def monthly_tables_job(
    spark: SparkSession,
    source: Source,
    *,
    split_date: date = date(2020, 4, 15),
    output_dir: str | None = None,
) -> DataFrame:
    """Build the monthly tables from the rows before `split_date`, then apply the remaining rows incrementally.

    Tables are registered in their business namespaces, such as `web.visit_summary`. Returns one row per table and month
    with its row counts before and after, its final sales, payments or page views, and whether it was overwritten.
    """
    output_dir = output_dir or new_scratch_path(spark, "monthly-tables")
    initial_sources, incremental_sources = _split_sources_by_date(
        spark, source, split_date
    )
    refresh_targets = targets(spark, initial_sources, output_dir)

    def build_and_update_table(name: str) -> DataFrame:
        table = refresh_targets[name].table
        get_or_create_namespace(spark, table.path.rpartition("/")[0], public=True)
        table.replace(refresh_targets[name].build())
        log.info("%s is stored by month", table.name)
        stats_before = materialize(
            spark.table(table.name)
            .groupBy("month")
            .agg(expr("count(*) AS rows_before"))
        )

        changed_months = INCREMENTAL_UPDATERS[name](
            spark, source, incremental_sources, output_dir
        )
        by_month = spark.table(table.name).groupBy("month")
        stats_after = by_month.agg(
            expr("count(*) AS rows_after"), F.sum(CONTROL_TOTALS[name]).alias("total")
        )
        return stats_before.join(stats_after, "month", "full").select(
            lit(name).alias("table_name"),
            "month",
            expr("coalesce(rows_before, 0) AS rows_before"),
            expr("coalesce(rows_after, 0) AS rows_after"),
            to_money("coalesce(total, 0)").alias("total_after"),
            col("month").isin(changed_months).alias("changed"),
        )

    return reduce(
        DataFrame.union,
        for_each_table(spark, build_and_update_table, list(INCREMENTAL_UPDATERS)),
    )


def funnel_upkeep_job(
    spark: SparkSession,
    source: Source,
    *,
    load_dates: tuple[date, ...] = (date(2020, 3, 1), date(2020, 5, 1)),
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the web log in successive loads, updating the funnels incrementally from the affected visits.

    Load 0 replaces the published log and lookups, and each date in `load_dates` starts a new load. Returns a snapshot
    of the stored product funnel after each `load_number`; the last snapshot is the funnel of the entire log.
    """
    output_dir = output_dir or new_scratch_path(spark, "funnel-upkeep")
    events, (web_log, lookups) = read_table(
        spark, source, "web_events"
    ), get_funnel_sources(spark, output_dir)
    load_number_col = sum(
        (
            (col("event_time") >= day_start(load_date)).cast("int")
            for load_date in load_dates
        ),
        lit(0),
    )
    lookups.replace(read_table(spark, source, "lookups"))
    snapshots = []
    for load_number in range(len(load_dates) + 1):
        write_load = web_log.append if load_number else web_log.replace
        write_load(events.filter(load_number_col == load_number), f"load{load_number}")
        funnel = update_funnels(web_log, lookups, output_dir)
        snapshots.append(
            materialize(funnel.select(lit(load_number).alias("load_number"), "*"))
        )
    return reduce(DataFrame.union, snapshots)


def _aggregate_report(
    report_name: str, df: DataFrame, label_sql: str, amount_sql: str, base_sql: str
) -> DataFrame:
    sums = (
        to_money(f"coalesce(sum({measure}), 0)") for measure in (amount_sql, base_sql)
    )
    return (
        df.groupBy(lit(report_name), expr(label_sql))
        .agg(*sums)
        .toDF("report", "label", "amount", "base")
    )


def _split_sources_by_date(
    spark: SparkSession, source: Source, split_date: date
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Split the sources into an initial load of rows before `split_date` and an incremental load of the rest."""
    before_split_conditions = {
        "weekly_sales": coalesce(
            parse_short_date("week_date") < split_date, lit(False)
        ),
        "subscriptions": col("start_date") < split_date,
        "web_events": col("event_time") < day_start(split_date),
    }
    tables = {
        name: read_table(spark, source, name)
        for name in (*before_split_conditions, "web_users", "lookups")
    }
    initial_sources = tables | {
        name: tables[name].filter(condition)
        for name, condition in before_split_conditions.items()
    }
    return initial_sources, {
        name: tables[name].filter(~condition)
        for name, condition in before_split_conditions.items()
    }
