"""Full refresh of all stored tables derived from the sources."""

import logging
from collections.abc import Callable, Mapping
from graphlib import TopologicalSorter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.maintenance.parallel import for_each_table
from tallyloom.plans.retail import catalogue
from tallyloom.plans.subscriptions.changes import read_plan_changes
from tallyloom.plans.subscriptions.payments import payment_schedule, get_payments_table
from tallyloom.plans.web import funnel, visits
from tallyloom.plans.weekly_sales import clean
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.stored import VersionedTable
from tallyloom.sources.tables import Source, read_table
from tallyloom.sources.warehouse import CatalogTable

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = "table_name string, status string, row_count bigint"


class RefreshTarget(NamedTuple):
    table: CatalogTable
    build: Callable[[], DataFrame]
    needs: tuple[str, ...] = ()


def targets(
    spark: SparkSession, source: Source, output_dir: str
) -> dict[str, RefreshTarget]:
    """Return the output table, build function and upstream dependencies of each derived table."""
    product_funnel_table = funnel.get_product_funnel_table(spark, output_dir)

    def build_weekly_sales() -> DataFrame:
        raw_df = read_table(spark, source, "weekly_sales")
        clean.quarantine_invalid_dates(raw_df, output_dir)
        return clean.clean_sales(raw_df)

    def build_product_details() -> DataFrame:
        hierarchy = catalogue.build_product_hierarchy(spark, source)
        catalogue.report_orphaned_entries(hierarchy, output_dir)
        return catalogue.product_details(hierarchy)

    return {
        "clean_weekly_sales": RefreshTarget(
            clean.get_clean_sales_table(spark, output_dir), build_weekly_sales
        ),
        "payments_2020": RefreshTarget(
            get_payments_table(spark, output_dir),
            lambda: payment_schedule(read_plan_changes(spark, source)),
        ),
        "product_funnel": RefreshTarget(
            product_funnel_table, lambda: funnel.product_funnel(spark, source)
        ),
        "category_funnel": RefreshTarget(
            funnel.get_category_funnel_table(spark, output_dir),
            lambda: funnel.category_funnel(product_funnel_table.read()),
            needs=("product_funnel",),
        ),
        "visit_summary": RefreshTarget(
            visits.get_visit_summary_table(spark, output_dir),
            lambda: visits.visit_summary(spark, source),
        ),
        "product_details": RefreshTarget(
            catalogue.get_product_details_table(spark, output_dir),
            build_product_details,
        ),
    }


def refresh_tables(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str,
    stop_after: int | None = None,
    afresh: bool = False,
    label: str | Mapping[str, str] | None = None,
) -> DataFrame:
    """Rebuild the derived tables in dependency order and return each table's status and row count.

    The status is 'done', 'failed', or 'pending' if the refresh stopped after `stop_after` tables. A
    failure propagates only to downstream tables. Each write is labelled with the refresh number, and
    a refresh is complete once its summary is written. Until then, another call resumes the same
    refresh and skips completed tables, unless `afresh` is set. Pass `label`, as a single string or a
    per-table mapping, to override the default label.
    """
    refresh_targets = targets(spark, source, output_dir)
    summary_table = VersionedTable(
        spark, f"{output_dir}/maintenance/last_refresh", SUMMARY_SCHEMA
    )
    last_refresh = summary_table.latest()
    label = label or f"refresh{last_refresh.number + 1 if last_refresh else 1}"
    labels = dict.fromkeys(refresh_targets, label) if isinstance(label, str) else label
    results = {
        name: {"table_name": name, "status": "pending", "row_count": None}
        for name in refresh_targets
    }

    def rebuild_table(name: str) -> dict:
        table, build, dependencies = refresh_targets[name]
        if any(results[dependency]["status"] != "done" for dependency in dependencies):
            log.error("%s is not rebuilt, because a table that it reads failed", name)
            return {"status": "failed"}
        try:
            latest = None if afresh else table.latest()
            run_label = labels[name]
            df = (
                table.read()
                if latest and latest.label == run_label
                else table.replace(build(), run_label)
            )
            return {"status": "done", "row_count": df.count()}
        except Exception:
            log.exception("Rebuilding %s failed", name)
            return {"status": "failed"}

    sorter = TopologicalSorter(
        {name: target.needs for name, target in refresh_targets.items()}
    )
    sorter.prepare()
    remaining = len(refresh_targets) if stop_after is None else stop_after
    while remaining > 0 and sorter.is_active():
        ready = sorter.get_ready()[:remaining]
        for name, result in zip(
            ready, for_each_table(spark, rebuild_table, ready), strict=True
        ):
            results[name] |= result
        sorter.done(*ready)
        remaining -= len(ready)

    summary_df = spark.createDataFrame(
        pa.Table.from_pylist(list(results.values())), SUMMARY_SCHEMA
    ).coalesce(1)
    return summary_df if sorter.is_active() else summary_table.replace(summary_df)


def full_refresh_job(
    spark: SparkSession,
    source: Source,
    *,
    stop_after: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a partial refresh, resume it to completion, and return the status of each derived table."""
    output_dir = output_dir or new_scratch_path(spark, "refresh")
    refresh_tables(spark, source, output_dir=output_dir, stop_after=stop_after)
    return refresh_tables(spark, source, output_dir=output_dir)
