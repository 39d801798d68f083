"""Physical plan tests for predicate pushdown, column pruning, and scan and shuffle counts."""

import re

import pytest

from tallyloom.operators import skew
from tallyloom.plans import (
    bank,
    delivery,
    maintenance,
    restaurant,
    retail,
    subscriptions,
    web,
    weekly_sales,
    wholesale,
)
from tallyloom.session import session_settings
from tallyloom.sources.schemas import BUSINESS_TABLES


def get_physical_plan(spark, query, data_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        return query(spark, data_dir)._jdf.queryExecution().executedPlan().toString()


def find_table_scans(plan, table):
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]
    assert scans
    return scans


@pytest.mark.parametrize(
    ("query", "table", "columns"),
    [
        (restaurant.top_dishes, "restaurant_lines", ["product_id", "quantity"]),
        (
            delivery.delivery_duration_range,
            "delivery_runs",
            ["duration", "cancellation"],
        ),
        (weekly_sales.missing_week_numbers, "weekly_sales", ["week_date"]),
        (web.funnel_leaders, "web_events", ["visit_id", "page_id", "event_type"]),
        (
            wholesale.order_value_by_nation,
            "lineitem",
            ["l_orderkey", "l_extendedprice", "l_discount"],
        ),
    ],
)
def test_table_is_scanned_once_with_column_pruning(
    spark, tiny_dir, query, table, columns
):
    (scan,) = find_table_scans(get_physical_plan(spark, query, tiny_dir), table)
    assert re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]) == columns


@pytest.mark.parametrize(
    ("query", "table", "pushed"),
    [
        (
            retail.retail_monthly_report_job,
            "basket_lines",
            "LessThan(start_txn_time,2021-02-01T00:00)",
        ),
        (
            restaurant.member_points,
            "restaurant_lines",
            "LessThanOrEqual(order_date,2023-06-30)",
        ),
        (
            bank.bank_customer_summary_view,
            "customer_nodes",
            "EqualTo(end_date,9999-12-31)",
        ),
        (
            subscriptions.plan_mix_on_date,
            "subscriptions",
            "LessThanOrEqual(start_date,2020-12-31)",
        ),
    ],
)
def test_date_filters_are_pushed_down(spark, tiny_dir, query, table, pushed):
    assert all(
        pushed in scan
        for scan in find_table_scans(get_physical_plan(spark, query, tiny_dir), table)
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (delivery.pizza_line_labels, 0),
        (delivery.pizza_ingredient_lists, 0),
        (retail.retail_sales_detail_view, 0),
        (web.web_event_detail_view, 0),
        (subscriptions.subscription_journeys, 1),
        (bank.running_balances, 1),
        (weekly_sales.weekly_sales_impact_job, 2),
    ],
)
def test_shuffle_count_is_minimal(spark, tiny_dir, query, shuffles):
    assert (
        len(re.findall(r"\bExchange ", get_physical_plan(spark, query, tiny_dir)))
        == shuffles
    )


def test_small_lookups_avoid_shuffle_when_auto_broadcast_is_disabled(spark, tiny_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            r"\bExchange ",
            get_physical_plan(spark, retail.retail_sales_detail_view, tiny_dir),
        )


@pytest.mark.parametrize("limit", ["10m", "-1"])
@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (
            maintenance.source_rule_audit,
            {"restaurant_lines": 2, "basket_lines": 1, "web_events": 1},
        ),
        (maintenance.constraint_audit, {"delivery_runs": 2, "web_events": 2}),
        (retail.product_tree_rollup, {"basket_lines": 1}),
        (bank.transactions_by_node_as_of, {"bank_transactions": 1}),
    ],
)
def test_fact_tables_are_scanned_once_plus_once_per_key(
    spark, tiny_dir, monkeypatch, stored_plans, query, scans, limit
):
    monkeypatch.setattr(skew, "TINY_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        final_plan = get_physical_plan(spark, query, tiny_dir)
    assert {
        table: len(find_table_scans("\n".join([*stored_plans, final_plan]), table))
        for table in scans
    } == scans


def test_load_scans_each_csv_file_once(spark, tiny_dir, stored_plans):
    final_plan = get_physical_plan(spark, maintenance.source_files_load, tiny_dir)
    assert "".join([*stored_plans, final_plan]).count("FileScan csv") == len(
        BUSINESS_TABLES
    )


def test_visit_summary_samples_hot_keys_before_aggregation(
    spark, tiny_dir, monkeypatch
):
    sampled_dfs = []
    monkeypatch.setattr(skew, "split_factor", lambda df, keys: sampled_dfs.append(df))
    monkeypatch.setattr(skew, "TINY_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        web.visits.visit_summary(spark, tiny_dir)
    assert len(sampled_dfs) == 5
    assert not any(
        "Aggregate" in df._jdf.queryExecution().analyzed().toString()
        for df in sampled_dfs
    )


def test_visit_summary_scans_events_once_for_visits_and_once_for_carts(
    spark, tiny_dir, monkeypatch, stored_plans
):
    sampled_files = {}
    monkeypatch.setattr(
        skew,
        "split_factor",
        lambda df, keys: sampled_files.update({keys[0]: df.inputFiles()}),
    )
    monkeypatch.setattr(skew, "TINY_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        final_plan = get_physical_plan(spark, web.visits.visit_summary, tiny_dir)
    assert (
        len(find_table_scans("\n".join([*stored_plans, final_plan]), "web_events")) == 2
    )
    assert not any(
        "/web_events.parquet" in path
        for key in ("visit_id", "cookie_id")
        for path in sampled_files[key]
    )
