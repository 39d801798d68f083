"""The reporting catalog: source tables, views over them, derived tables and the period report.

Each business has a namespace located at its directory in `output_dir`; see `sources.warehouse.get_or_create_namespace`
for the naming scheme. The views and the report are defined in Spark SQL under `definitions`. They reference tables
rather than file paths, so new source rows are visible as soon as they are written.
"""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial, reduce
from importlib import resources
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyloom.functions.dates import parse_short_date
from tallyloom.functions.numbers import to_money
from tallyloom.operators import intervals
from tallyloom.operators.skew import can_broadcast
from tallyloom.plans.bank.movements import SIGNED_AMOUNT_SQL
from tallyloom.plans.bank.nodes import OPEN_END_DATE
from tallyloom.plans.maintenance.funnel_upkeep import update_funnels
from tallyloom.plans.maintenance.parallel import for_each_table
from tallyloom.plans.maintenance.progress import build_progress_label, get_pending_loads
from tallyloom.plans.maintenance.refresh import refresh_tables, targets
from tallyloom.plans.maintenance.upkeep import INCREMENTAL_UPDATERS, keep_visits
from tallyloom.plans.web.events import EVENT_NAMES
from tallyloom.plans.web.visit_finder import IndexedVisitFinder
from tallyloom.sources.schemas import BUSINESS_TABLES
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.tables import Source, has_table, read_table
from tallyloom.sources.warehouse import AppendableTable, get_or_create_namespace

log = logging.getLogger(__name__)

# Maps each published source table to its business and its date column, if any.
SOURCES = {
    "lookups": ("shared", None),
    "restaurant_customers": ("restaurant", None),
    "restaurant_lines": ("restaurant", "order_date"),
    "subscriptions": ("subscriptions", "start_date"),
    "weekly_sales": ("weekly_sales", "week_date"),
    "bank_transactions": ("bank", "txn_date"),
    "customer_nodes": ("bank", None),
    "web_users": ("web", None),
    "web_events": ("web", "event_time"),
    "basket_lines": ("retail", "start_txn_time"),
}
# Partitioned by month so that period reports and incremental visit updates benefit from partition pruning.
MONTHLY_SOURCES = ("basket_lines", "web_events")
# The source tables that each derived table depends on.
DERIVED_TABLE_INPUTS = {
    "clean_weekly_sales": ("weekly_sales",),
    "payments_2020": ("subscriptions",),
    "visit_summary": ("web_events", "web_users", "lookups"),
    "product_funnel": ("web_events", "lookups"),
    "category_funnel": ("web_events", "lookups"),
    "product_details": ("lookups",),
}
# Maps each view to its business. Views must be listed in dependency order.
VIEWS = {
    "vw_order_details": "restaurant",
    "vw_customer_summary": "bank",
    "vw_full_event_detail": "web",
    "vw_products": "retail",
    "vw_sales_detail": "retail",
}
# The column summed as a control total, alongside the row count, for each reporting view and derived table.
CONTROL_TOTALS = {
    "vw_order_details": "line_total",
    "vw_customer_summary": "signed_amount",
    "vw_full_event_detail": "sequence_number",
    "vw_sales_detail": "net_revenue",
    "clean_weekly_sales": "sales",
    "payments_2020": "amount",
    "product_funnel": "views",
    "category_funnel": "views",
    "visit_summary": "page_views",
    "product_details": "price",
}
TOTALS_SCHEMA = "object_name string, row_count bigint, total decimal(24,2)"
FRESHNESS_SCHEMA = (
    "table_name string, source_name string, state string, unseen_loads array<string>"
)


def get_source_table(
    spark: SparkSession, output_dir: str, name: str
) -> AppendableTable:
    """Return the published source table with the given name."""
    business, date_col = SOURCES[name]
    path = f"{output_dir}/{business}/{name}"
    return AppendableTable(
        spark,
        path,
        BUSINESS_TABLES[name],
        dated_by=date_col if name in MONTHLY_SOURCES else None,
    )


def get_funnel_sources(
    spark: SparkSession, output_dir: str
) -> tuple[AppendableTable, AppendableTable]:
    """Return the published `web_events` and `lookups` tables."""
    return get_source_table(spark, output_dir, "web_events"), get_source_table(
        spark, output_dir, "lookups"
    )


def read_published_sources(
    spark: SparkSession, output_dir: str
) -> dict[str, DataFrame]:
    """Read the published source tables into a mapping that any query accepts as its `source`."""
    source_dfs = for_each_table(
        spark,
        lambda name: get_source_table(spark, output_dir, name).read(),
        list(SOURCES),
    )
    return dict(zip(SOURCES, source_dfs, strict=True))


def get_catalog_names(spark: SparkSession, output_dir: str) -> dict[str, str]:
    """Return the qualified names of all source tables, views, derived tables and the `period_report` function."""
    business_by_object = (
        {name: business for name, (business, _) in SOURCES.items()}
        | VIEWS
        | {"period_report": "retail"}
    )
    namespaces = {
        business: get_or_create_namespace(
            spark, f"{output_dir}/{business}", public=True
        )
        for business in set(business_by_object.values())
    }
    catalog_names = {
        name: f"{namespaces[business]}.{name}"
        for name, business in business_by_object.items()
    }
    return catalog_names | {
        name: target.table.name
        for name, target in targets(spark, {}, output_dir).items()
    }


def define_views(spark: SparkSession, output_dir: str) -> None:
    """Create the views and the `period_report(start_date, end_date)` table function over the stored sources.

    They persist for the lifetime of the catalog. The function returns the same rows as `retail_monthly_report_job`,
    or none if the date range is reversed or either date is null. Spark resolves table functions only in the current
    namespace: `USE retail; SELECT * FROM period_report(DATE '2021-02-01', DATE '2021-02-28')`.
    """
    catalog_names = get_catalog_names(spark, output_dir)
    template_vars = catalog_names | _build_sql_fragments(
        read_published_sources(spark, output_dir)
    )
    # A partition filter gives the planner a table's size, so the table is broadcast only while it is small.
    template_vars |= {
        name: f"(SELECT * EXCEPT (load) FROM {catalog_names[name]} WHERE load IS NOT NULL)"
        for name in SOURCES
    }

    def render_sql(name: str) -> str:
        return (
            (resources.files(__package__) / "definitions" / f"{name}.sql")
            .read_text("utf-8")
            .format(**template_vars)
        )

    for view in VIEWS:
        spark.sql(
            f"CREATE OR REPLACE VIEW {catalog_names[view]} AS\n{render_sql(view)}"
        )
    signature = f"{catalog_names['period_report']}(start_date DATE, end_date DATE)"
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {signature} RETURNS TABLE RETURN\n{render_sql('period_report')}"
    )


def publish_catalog(
    spark: SparkSession, source: Source, *, output_dir: str
) -> DataFrame:
    """Overwrite the published sources, create the views, report and derived tables, and return the control totals."""
    log.info("Publishing %s", ", ".join(get_catalog_names(spark, output_dir).values()))

    def overwrite_source(name: str) -> DataFrame:
        return get_source_table(spark, output_dir, name).replace(
            read_table(spark, source, name)
        )

    for_each_table(spark, overwrite_source, list(SOURCES))
    define_views(spark, output_dir)
    rebuild_derived_tables(spark, output_dir)
    return compute_control_totals(spark, output_dir)


def restore_catalog(spark: SparkSession, output_dir: str) -> None:
    """Re-register every object published in `output_dir`, for applications without a shared metastore."""
    define_views(spark, output_dir)
    for target in targets(spark, {}, output_dir).values():
        target.table.publish()


def query_catalog(
    spark: SparkSession, output_dir: str, *, sql: str, business: str = "retail"
) -> DataFrame:
    """Run a SQL statement against the catalog published in `output_dir`, using the namespace of `business`."""
    if business not in {source_business for source_business, _ in SOURCES.values()}:
        raise ValueError(f"The catalog has no business {business!r}.")
    restore_catalog(spark, output_dir)
    session = spark.newSession()
    session.catalog.setCurrentDatabase(
        get_or_create_namespace(spark, f"{output_dir}/{business}", public=True)
    )
    return session.sql(sql)


def append_sources(
    spark: SparkSession, new_rows: Mapping[str, DataFrame], load: str, output_dir: str
) -> None:
    """Append rows to the published sources as the batch `load`, skipping tables that already contain it."""
    for_each_table(
        spark,
        lambda name: get_source_table(spark, output_dir, name).append(
            new_rows[name], load
        ),
        list(new_rows),
    )


def rebuild_derived_tables(spark: SparkSession, output_dir: str) -> None:
    """Rebuild all derived tables from the published sources, ignoring progress from any interrupted refresh."""
    labels = {
        name: build_progress_label(*_get_input_tables(spark, output_dir, name))
        for name in DERIVED_TABLE_INPUTS
    }
    summary_df = refresh_tables(
        spark,
        read_published_sources(spark, output_dir),
        output_dir=output_dir,
        afresh=True,
        label=labels,
    )
    if failed_tables := [
        row["table_name"] for row in summary_df.filter("status != 'done'").collect()
    ]:
        raise RuntimeError(f"Could not build {', '.join(failed_tables)}.")


def ingest_new_rows(
    spark: SparkSession, arrivals: Source, *, load: str, output_dir: str
) -> DataFrame:
    """Append new rows to the published sources, update all derived tables, and return the overwritten months.

    `arrivals` only needs to contain tables with new rows. If interrupted, retry with the same `load`. The result comes
    from `catch_up`, which also applies any earlier loads that are still pending.
    """
    new_rows = {
        name: read_table(spark, arrivals, name)
        for name in SOURCES
        if has_table(spark, arrivals, name)
    }
    append_sources(spark, new_rows, load, output_dir)
    return catch_up(spark, output_dir)


def catch_up(spark: SparkSession, output_dir: str) -> DataFrame:
    """Apply pending loads to each derived table in a published catalog and return the overwritten months.

    All pending loads are applied in a single pass that recomputes only the affected keys. A table that was written by
    another job, or whose source was replaced, is fully rebuilt and all its months are returned. The funnels and the
    product details are not partitioned by month, so they are omitted from the result.
    """
    sources, (events_table, lookups_table) = read_published_sources(
        spark, output_dir
    ), get_funnel_sources(spark, output_dir)
    refresh_targets = targets(spark, sources, output_dir)
    updaters = INCREMENTAL_UPDATERS | {
        "visit_summary": partial(keep_visits, finder=IndexedVisitFinder(events_table))
    }

    def update_table(name: str) -> list[date]:
        table = refresh_targets[name].table
        input_tables = _get_input_tables(spark, output_dir, name)
        label = build_progress_label(*input_tables)
        pending_loads = get_pending_loads(table, *input_tables)
        if pending_loads is None:
            table.replace(refresh_targets[name].build(), label)
            return table.months()
        if not any(pending_loads):
            table.publish()
            return []
        source_loads = zip(DERIVED_TABLE_INPUTS[name], pending_loads, strict=True)
        new_rows = {
            source: sources[source].filter(col("load").isin(loads))
            for source, loads in source_loads
            if loads
        }
        # The update is idempotent: if the job stops before relabelling, a retry recomputes the same keys.
        months = updaters[name](spark, sources, new_rows, output_dir)
        table.relabel(label)
        return months

    overwritten_months = zip(
        updaters, for_each_table(spark, update_table, list(updaters)), strict=True
    )
    update_funnels(events_table, lookups_table, output_dir)
    # A lookup entry of any kind could be a product's missing parent, so flatten the entire hierarchy again.
    products_target = refresh_targets["product_details"]
    if products_target.table.label() == build_progress_label(lookups_table):
        products_target.table.publish()
    else:
        products_target.table.replace(
            products_target.build(), build_progress_label(lookups_table)
        )
    rows = [(name, month) for name, months in overwritten_months for month in months]
    return spark.createDataFrame(rows, "table_name string, month date")


def table_freshness(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the pending loads of each derived table in a published catalog, with one row per input source.

    The `state` is 'current', 'behind' if there are `unseen_loads`, or 'unknown' if `catch_up` would fully rebuild the
    table, in which case `unseen_loads` is null. Only metadata is read, so a scheduler can poll this frequently.
    """
    rows = []
    for name, target in targets(spark, {}, output_dir).items():
        pending_loads = get_pending_loads(
            target.table, *_get_input_tables(spark, output_dir, name)
        )
        for source, loads in zip_longest(
            DERIVED_TABLE_INPUTS[name], pending_loads or ()
        ):
            rows.append(
                (
                    name,
                    source,
                    "unknown" if loads is None else "behind" if loads else "current",
                    loads,
                )
            )
    return spark.createDataFrame(rows, FRESHNESS_SCHEMA)


def compute_control_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the row count and control total of each reporting view and derived table, read from a new session."""
    catalog_names = get_catalog_names(spark, output_dir)
    session = spark.newSession()

    def compute_totals(name: str) -> dict:
        totals_df = session.table(catalog_names[name]).agg(
            count("*"), to_money(f"coalesce(sum({CONTROL_TOTALS[name]}), 0)")
        )
        return {"object_name": name} | totals_df.toDF(
            "row_count", "total"
        ).first().asDict()

    rows = for_each_table(session, compute_totals, list(CONTROL_TOTALS))
    return spark.createDataFrame(pa.Table.from_pylist(rows), TOTALS_SCHEMA)


def reporting_catalog_job(
    spark: SparkSession,
    source: Source,
    *,
    late_month: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the catalog without `late_month`, append its rows, rebuild, and return the control totals per stage.

    The stages are 'built', 'appended' (the views include the late-arriving rows) and 'rebuilt' (the derived tables
    include them too). `late_month` matches that calendar month in every year.
    """
    output_dir = output_dir or new_scratch_path(spark, "catalog")
    initial_rows = {name: read_table(spark, source, name) for name in SOURCES}
    late_rows = {}
    for name, (_, date_col) in SOURCES.items():
        if date_col:
            is_late = F.month(
                parse_short_date(date_col) if name == "weekly_sales" else date_col
            ).eqNullSafe(late_month)
            initial_rows[name], late_rows[name] = initial_rows[name].filter(
                ~is_late
            ), initial_rows[name].filter(is_late)

    stage_totals = {
        "built": publish_catalog(spark, initial_rows, output_dir=output_dir)
    }
    append_sources(spark, late_rows, f"month{late_month:02}", output_dir)
    stage_totals["appended"] = compute_control_totals(spark, output_dir)
    rebuild_derived_tables(spark, output_dir)
    stage_totals["rebuilt"] = compute_control_totals(spark, output_dir)
    return reduce(
        DataFrame.union,
        (
            df.select(lit(stage).alias("stage"), "*")
            for stage, df in stage_totals.items()
        ),
    )


def _get_input_tables(
    spark: SparkSession, output_dir: str, name: str
) -> list[AppendableTable]:
    return [
        get_source_table(spark, output_dir, source)
        for source in DERIVED_TABLE_INPUTS[name]
    ]


def _build_sql_fragments(sources: Mapping[str, DataFrame]) -> dict[str, str]:
    """Return the SQL fragments shared by the SQL templates and the DataFrame code."""
    when_clauses = " ".join(
        f"WHEN {code} THEN '{name}'" for code, name in EVENT_NAMES.items()
    )
    return {
        "signed_amount": SIGNED_AMOUNT_SQL,
        "open_end": OPEN_END_DATE,
        "event_codes": ", ".join(map(str, EVENT_NAMES)),
        "event_name": f"CASE event_type {when_clauses} END",
        "tick": intervals.ONE_MICROSECOND,
        "level": intervals.LEVEL_SQL,
        "blocks_of_period": intervals.BLOCKS_SQL,
        "event_second": intervals.second_sql("event_time"),
        "block_of_event": intervals.block_sql("_second", "_probed"),
        "event_in_period": intervals.containment_sql("event_time"),
        # The planner cannot estimate the size of a recursive CTE, but this one returns no more rows than its input.
        "product_hint": (
            "/*+ BROADCAST(product) */" if can_broadcast(sources["lookups"]) else ""
        ),
    }
