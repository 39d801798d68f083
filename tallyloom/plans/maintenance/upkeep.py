"""Incremental updates of the month-partitioned tables from new source rows, without recomputing their full history.

Each output row depends only on the source rows for a single key: a week, a customer or a visit. Only the keys
affected by the new rows are recomputed, and only the monthly partitions with changed rows are overwritten. Updates
are idempotent because a key's rows are replaced rather than appended.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from tallyloom.functions.dates import parse_short_date
from tallyloom.operators.intervals import with_period_flag
from tallyloom.operators.skew import join_dimension
from tallyloom.plans.maintenance.parallel import for_each_table
from tallyloom.plans.subscriptions.changes import read_plan_changes
from tallyloom.plans.subscriptions.payments import (
    CUTOFF,
    payment_schedule,
    get_payments_table,
)
from tallyloom.plans.web.events import read_campaigns, read_product_pages
from tallyloom.plans.web.visit_finder import VisitFinder, materialize_distinct_visit_ids
from tallyloom.plans.web.visits import visit_summary, get_visit_summary_table
from tallyloom.plans.weekly_sales.clean import (
    clean_sales,
    get_clean_sales_table,
    quarantine_invalid_dates,
)
from tallyloom.sources.monthly import MonthlyPartitionedTable
from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import Source, read_table

NewRows = Mapping[str, DataFrame]


def keep_weekly_sales(
    spark: SparkSession, source: Source, new: NewRows, output_dir: str
) -> list[date]:
    """Recompute clean sales for weeks with new rows, filtering on raw date strings to allow predicate pushdown."""
    if "weekly_sales" not in new:
        return []
    # Safe to collect: two-digit years allow at most 36,525 distinct dates.
    weeks = {
        week
        for (week,) in new["weekly_sales"]
        .select(parse_short_date("week_date"))
        .distinct()
        .collect()
    }
    raw_df = read_table(spark, source, "weekly_sales")
    if None in weeks:
        quarantine_invalid_dates(raw_df, output_dir)
    if not (weeks := weeks - {None}):
        return []
    date_strings = {
        f"{w.day:0{d}}/{w.month:0{m}}/{w.year % 100:02}"
        for w in weeks
        for d in (1, 2)
        for m in (1, 2)
    }
    cleaned_df = clean_sales(
        raw_df.filter(f"week_date IN ({', '.join(map(repr, sorted(date_strings)))})")
    )
    keys_df = spark.sql(
        f"VALUES {', '.join(f'DATE {str(week)!r}' for week in weeks)} AS weeks(week_date)"
    )
    return get_clean_sales_table(spark, output_dir).update(
        cleaned_df, keys_df, since=min(weeks)
    )


def keep_payments(
    spark: SparkSession, source: Source, new: NewRows, output_dir: str
) -> list[date]:
    """Recompute payments for customers with new plan changes. A change never affects payments before its start date."""
    if "subscriptions" not in new:
        return []
    new_changes_df = read_plan_changes(spark, new).filter(col("start_date") <= CUTOFF)
    customers_df = materialize(
        new_changes_df.groupBy("customer_id").agg(F.min("start_date").alias("day"))
    )
    if not (since := _get_min_date(customers_df, "day")):
        return []
    keys_df = customers_df.select("customer_id")
    history_df = join_dimension(
        read_plan_changes(spark, source), keys_df, "customer_id", "left_semi"
    )
    return get_payments_table(spark, output_dir).update(
        payment_schedule(history_df), keys_df, since
    )


def keep_visits(
    spark: SparkSession,
    source: Source,
    new: NewRows,
    output_dir: str,
    finder: VisitFinder | None = None,
) -> list[date]:
    """Recompute the summaries of visits affected by new events, cookie registrations, products or campaigns.

    Without a `finder`, looking up their events requires a full scan of the event log.
    """
    summary_table = get_visit_summary_table(spark, output_dir)
    finder = finder or VisitFinder(read_table(spark, source, "web_events"))
    affected_dfs = [new["web_events"]] if "web_events" in new else []
    if "web_users" in new:
        affected_dfs.append(finder.with_cookies(new["web_users"]))
    if "lookups" in new:
        affected_dfs += [
            finder.on_pages(read_product_pages(spark, new)),
            _read_visits_started_in_periods(summary_table, read_campaigns(spark, new)),
        ]
    if not affected_dfs:
        return []
    keys_df = materialize_distinct_visit_ids(affected_dfs)
    events_df = materialize(finder.events_of(keys_df))
    if not (since := _get_min_date(events_df, "event_time")):
        return []
    inputs = {
        name: read_table(spark, source, name) for name in ("web_users", "lookups")
    } | {"web_events": events_df}
    return summary_table.update(visit_summary(spark, inputs), keys_df, since)


INCREMENTAL_UPDATERS: dict[
    str, Callable[[SparkSession, Source, NewRows, str], list[date]]
] = {
    "clean_weekly_sales": keep_weekly_sales,
    "payments_2020": keep_payments,
    "visit_summary": keep_visits,
}


def apply_new_rows(
    spark: SparkSession, source: Source, new: NewRows, output_dir: str
) -> dict[str, list[date]]:
    """Update the month-partitioned tables from unpublished sources and return the overwritten months per table.

    `source` contains all source rows, including the new ones. `new` contains the new rows for each table that has any.
    """
    months = for_each_table(
        spark,
        lambda name: INCREMENTAL_UPDATERS[name](spark, source, new, output_dir),
        list(INCREMENTAL_UPDATERS),
    )
    return dict(zip(INCREMENTAL_UPDATERS, months, strict=True))


def _read_visits_started_in_periods(
    summary_table: MonthlyPartitionedTable, periods_df: DataFrame
) -> DataFrame:
    """Read the stored visits that started in any of the periods, pruning partitions outside their overall range."""
    min_date, max_date = periods_df.agg(
        to_date(F.min("start_date")), to_date(F.max("end_date"))
    ).first()
    if not (min_date and max_date):
        return summary_table.read().limit(0)
    visit_starts_df = summary_table.read((min_date, max_date)).select(
        "visit_id", "visit_start_time"
    )
    return with_period_flag(
        visit_starts_df, periods_df, "visit_start_time", "during"
    ).filter("during")


def _get_min_date(df: DataFrame, column: str) -> date | None:
    return df.agg(to_date(F.min(column))).first()[0]
