"""Tests that reports match between stored layers and raw tables, and that monthly tables stay in sync with sources."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tallyloom.catalog import get_reference_sql
from tallyloom.plans import retail, subscriptions, web, weekly_sales
from tallyloom.plans.maintenance.layers import (
    layer_reports,
    monthly_tables_job,
    stored_layer_reports_job,
)
from tallyloom.plans.maintenance.refresh import targets
from tallyloom.session import session_settings
from tallyloom.sources.tables import read_table
from tests.support import assert_same_result, run_sql, collect_sorted_tuples

LAYER_JOBS = {
    "clean_weekly_sales": weekly_sales.weekly_sales_clean_job,
    "payments_2020": subscriptions.subscription_payments_job,
    "visit_summary": web.web_visit_summary_job,
    "product_funnel": web.web_funnel_job,
    "product_details": retail.product_details_job,
}
# (date column, measure column) for each monthly table.
MONTHLY_TABLE_COLUMNS = {
    "clean_weekly_sales": ("week_date", "sales"),
    "payments_2020": ("payment_date", "amount"),
    "visit_summary": ("visit_start_time", "page_views"),
}


@pytest.fixture(scope="module")
def layers(spark, tiny_dir, tmp_path_factory):
    """Build the layers and return their directory, the job's reports, and the only source table still required."""
    layers_dir = str(tmp_path_factory.mktemp("layers"))
    reports = stored_layer_reports_job(spark, tiny_dir, output_dir=layers_dir).toArrow()
    return (
        layers_dir,
        reports,
        {"basket_lines": read_table(spark, tiny_dir, "basket_lines")},
    )


@pytest.mark.parametrize(
    "report",
    [
        weekly_sales.weekly_sales_impact_job,
        weekly_sales.weekly_sales_totals,
        weekly_sales.average_transaction_size,
        web.funnel_leaders,
        web.category_funnel_rates,
        retail.retail_monthly_report_job,
        retail.top_sellers,
    ],
)
def test_reports_read_stored_layers_without_upstream_raw_tables(
    spark, tiny_dir, layers, report
):
    layers_dir, _, source = layers
    assert_same_result(
        report(spark, source, layers_dir=layers_dir),
        run_sql(tiny_dir, get_reference_sql(report)),
    )


def test_layer_reports_match_layer_totals_and_rerun_without_upstream_sources(
    spark, tiny_dir, layers
):
    layers_dir, reports, source = layers
    assert_same_result(layer_reports(spark, source, layers_dir=layers_dir), reports)

    def get_reference_rows(name):
        return run_sql(tiny_dir, get_reference_sql(LAYER_JOBS[name])).to_pylist()

    funnel = get_reference_rows("product_funnel")
    visits = get_reference_rows("visit_summary")
    metric_rows = [
        ("cart_abandonment", r["product_category"], r["abandoned"], r["cart_adds"])
        for r in funnel
    ]
    metric_rows += [
        ("campaign_purchases", r["campaign_name"] or "No Campaign", r["purchase"], 1)
        for r in visits
    ]
    for row in get_reference_rows("clean_weekly_sales"):
        if -84 <= (days := (row["week_date"] - date(2020, 6, 15)).days) < 84:
            metric_rows.append(
                (
                    "sales_impact",
                    row["region"],
                    row["sales"] * (days >= 0),
                    row["sales"] * (days < 0),
                )
            )
    revenue_sql = "SELECT prod_id, sum(qty * price * (1 - discount * 0.01)) FROM basket_lines GROUP BY prod_id"
    net_revenue = dict(collect_sorted_tuples(run_sql(tiny_dir, revenue_sql)))
    product_sales = [
        (r["category_name"], net_revenue[r["style_id"]])
        for r in get_reference_rows("product_details")
        if r["style_id"] in net_revenue
    ]
    metric_rows += [
        ("category_revenue", category, revenue, 0)
        for category, revenue in product_sales
    ]
    metric_rows += [
        ("category_revenue", category, 0, sum(net_revenue.values()))
        for category in dict(product_sales)
    ]

    expected = {}
    for report, label, amount, base in metric_rows:
        totals = expected.get(key := (report, label or "unknown"), (0, 0))
        expected[key] = (totals[0] + amount, totals[1] + base)
    assert {row[:2]: row[2:4] for row in collect_sorted_tuples(reports)} == expected
    for *_, amount, base, pct in collect_sorted_tuples(reports):
        assert abs(pct - 100 * amount / base) <= 0.005 if base else pct is None


@pytest.mark.parametrize("tables", ["tiny_dir", "empty_dir"])
def test_monthly_tables_match_full_build_and_rewrite_only_changed_partitions(
    spark, tables, request, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    arrival_exprs = {
        "weekly_sales": "try_strptime(week_date, '%d/%m/%y')",
        "subscriptions": "start_date",
        "web_events": "event_time",
        "web_users": "DATE '2000-01-01'",
        "lookups": "DATE '2000-01-01'",
    }
    for name, arrival_expr in arrival_exprs.items():
        initial_batch = run_sql(
            data_dir, f"FROM {name} WHERE {arrival_expr} < DATE '2020-04-15'"
        )
        pq.write_table(initial_batch, tmp_path / f"{name}.parquet")

    def get_rows_by_month(source_dir, name):
        rows_by_month = {}
        for row in run_sql(
            source_dir, f"FROM ({get_reference_sql(LAYER_JOBS[name])}) ORDER BY ALL"
        ).to_pylist():
            day = row[MONTHLY_TABLE_COLUMNS[name][0]]
            rows_by_month.setdefault(date(day.year, day.month, 1), []).append(row)
        return rows_by_month

    expected = []
    for name, (_, measure_col) in MONTHLY_TABLE_COLUMNS.items():
        initial = get_rows_by_month(tmp_path, name)
        final = get_rows_by_month(data_dir, name)
        for month in sorted(initial | final):
            before, after = initial.get(month, []), final.get(month, [])
            expected.append(
                (
                    name,
                    month,
                    len(before),
                    len(after),
                    sum(row[measure_col] for row in after),
                    before != after,
                )
            )

    assert (
        collect_sorted_tuples(
            monthly_tables_job(spark, data_dir, output_dir=f"{tmp_path}/out")
        )
        == expected
    )
    rewritten = sorted(
        (path.parents[1].name, path.name)
        for path in tmp_path.glob("out/*/*/v*-changes/month=*")
    )
    assert rewritten == [
        (name, f"month={month}") for name, month, *_, changed in expected if changed
    ]
    for name in MONTHLY_TABLE_COLUMNS:
        catalog_df = spark.table(targets(spark, {}, f"{tmp_path}/out")[name].table.name)
        assert_same_result(
            catalog_df.drop("month"),
            run_sql(data_dir, get_reference_sql(LAYER_JOBS[name])),
        )


def test_impact_report_prunes_month_partitions(spark, layers):
    layers_dir, _, source = layers
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        report_df = weekly_sales.weekly_sales_impact_job(
            spark, source, layers_dir=layers_dir
        )
        plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert (
        ">= 2020-03-01"
        in plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )


def test_empty_sources_produce_no_reports(spark, empty_dir):
    assert collect_sorted_tuples(stored_layer_reports_job(spark, empty_dir)) == []
