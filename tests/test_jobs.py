"""Test job side effects (tables, quarantined rows, views and logs), parameters and idempotency."""

import logging
from datetime import date
from decimal import Decimal

import pytest

from tallyloom.catalog import get_reference_sql
from tallyloom.plans import (
    bank,
    delivery,
    restaurant,
    retail,
    subscriptions,
    web,
    weekly_sales,
)
from tallyloom.plans.bank.nodes import (
    merge_node_reassignments,
    node_history_table,
    read_node_periods,
)
from tallyloom.plans.delivery import clean
from tallyloom.plans.delivery.ratings import merge_ratings, get_ratings_table
from tallyloom.plans.delivery.runners import build_delivery_report
from tallyloom.plans.subscriptions.payments import payment_schedule
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.stored import VersionedTable
from tests.awkward_rows import WEEKLY_SALES
from tests.support import (
    assert_same_result,
    make_df,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


def stored(spark, output_dir, name):
    return VersionedTable(spark, f"{output_dir}/{name}").read()


@pytest.fixture
def log(caplog):
    caplog.set_level(logging.INFO, "tallyloom")
    return caplog


@pytest.mark.parametrize(
    "job",
    [
        delivery.delivery_ratings_upsert,
        delivery.pizza_menu_append,
        subscriptions.subscription_payments_job,
        weekly_sales.weekly_sales_clean_job,
        bank.node_history_merge,
        web.web_funnel_job,
        web.web_visit_summary_job,
        retail.product_details_job,
    ],
)
def test_job_is_idempotent(spark, job, awkward_dir, tmp_path):
    first_result = collect_sorted_tuples(
        job(spark, awkward_dir, output_dir=str(tmp_path))
    )
    assert first_result
    assert (
        collect_sorted_tuples(job(spark, awkward_dir, output_dir=str(tmp_path)))
        == first_result
    )


@pytest.mark.parametrize(
    ("job", "view"),
    [
        (restaurant.restaurant_order_details_job, "restaurant_order_details"),
        (delivery.pizza_orders_clean, "pizza_orders_clean"),
        (delivery.delivery_runs_clean, "delivery_runs_clean"),
        (bank.bank_customer_summary_view, "bank_customer_summary"),
        (web.web_event_detail_view, "web_event_detail"),
        (retail.retail_sales_detail_view, "retail_sales_detail"),
    ],
)
def test_job_replaces_existing_temp_view(spark, job, view, awkward_dir):
    spark.range(1).createOrReplaceTempView(view)
    assert collect_sorted_tuples(job(spark, awkward_dir)) == collect_sorted_tuples(
        spark.sql(f"SELECT * FROM {view}")
    )


def test_delivery_report_reads_from_published_clean_layer(spark, awkward_dir):
    report_df = delivery.delivery_report_job(spark, awkward_dir)
    expected_counts = {
        "pizza_orders_clean": 14,
        "run_details": 21,
        "delivered_run_details": 17,
    }
    assert {
        view: spark.table(view).count() for view in expected_counts
    } == expected_counts
    assert collect_sorted_tuples(report_df) == collect_sorted_tuples(
        build_delivery_report(spark.sql("SELECT * FROM delivered_run_details"))
    )
    assert not any("pizza_orders.parquet" in file for file in report_df.inputFiles())


def test_menu_append_preserves_previously_added_pizzas(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, lookups=[{"id": 7, "kind": "topping", "item_no": 1, "name": "Fig"}]
    )
    for name in ("Supreme", "Royal", "Supreme"):
        recipes_df = delivery.pizza_menu_append(
            spark, data_dir, new_pizza=name, output_dir=str(tmp_path)
        )
    assert collect_sorted_tuples(recipes_df) == [
        (8, "Supreme", 1, "Fig"),
        (9, "Royal", 1, "Fig"),
    ]


def test_only_unrecovered_products_are_stored_for_retargeting(
    spark, sample_dir, tmp_path
):
    df = web.cart_retargeting_job(spark, sample_dir, output_dir=str(tmp_path))
    assert not df.filter("recovered_at IS NOT NULL").isEmpty()
    assert collect_sorted_tuples(
        stored(spark, tmp_path, "web/retargeting_list")
    ) == collect_sorted_tuples(df.filter("recovered_at IS NULL"))


def test_allocation_policy_views_retain_months_missing_from_report(spark, tmp_path):
    deposits = [(1, "2020-01-05", "deposit", 10), (1, "2020-02-05", "deposit", 5)]
    data_dir = write_tables(tmp_path, bank_transactions=deposits)
    assert collect_sorted_tuples(bank.bank_allocation_job(spark, data_dir)) == [
        (date(2020, 2, 1), 10, 15.0, 15)
    ]
    assert collect_sorted_tuples(spark.table("bank_allocation_option_1")) == [
        (date(2020, 2, 1), 10),
        (date(2020, 3, 1), 15),
    ]
    assert collect_sorted_tuples(spark.table("bank_allocation_option_3")) == [
        (date(2020, 1, 1), 10),
        (date(2020, 2, 1), 15),
    ]


def test_order_details_job_logs_dropped_line_count_and_preview(spark, awkward_dir, log):
    restaurant.restaurant_order_details_job(spark, awkward_dir)
    assert "'left_out': 7" in log.text
    assert log.text.count("Preview") == 10


def test_clean_and_quarantined_sales_reconcile_with_input(spark, awkward_dir, tmp_path):
    cleaned_df = weekly_sales.weekly_sales_clean_job(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    rejected_df = stored(spark, tmp_path, "weekly_sales/rejected_weekly_sales")
    assert collect_sorted_tuples(rejected_df.select("week_date")) == sorted(
        (row[0],) for row in WEEKLY_SALES if row[1] == "West"
    )
    assert cleaned_df.count() + rejected_df.count() == len(WEEKLY_SALES)


def test_category_funnel_aggregates_product_funnel(spark, awkward_dir, tmp_path):
    products_df = web.web_funnel_job(spark, awkward_dir, output_dir=str(tmp_path))
    expected_df = products_df.groupBy("product_category").sum(
        "views", "cart_adds", "abandoned", "purchases"
    )
    assert collect_sorted_tuples(
        stored(spark, tmp_path, "web/category_funnel")
    ) == collect_sorted_tuples(expected_df)


def test_orphaned_and_cyclic_hierarchy_entries_are_reported(
    spark, awkward_dir, tmp_path
):
    retail.product_details_job(spark, awkward_dir, output_dir=str(tmp_path))
    reasons = dict(
        collect_sorted_tuples(
            stored(spark, tmp_path, "retail/detached_entries").select("id", "reason")
        )
    )
    assert reasons == dict.fromkeys([104, 205], "missing parent") | dict.fromkeys(
        [105, 106, 206, 210], "cycle"
    )


def test_retail_report_accepts_custom_date_range(spark, tiny_dir, log):
    report_df = retail.retail_monthly_report_job(
        spark, tiny_dir, start=date(2021, 2, 1), end=date(2021, 2, 28)
    )
    sql = (
        get_reference_sql(retail.retail_monthly_report_job)
        .replace("01-01", "02-01")
        .replace("01-31", "02-28")
    )
    assert_same_result(report_df, run_sql(tiny_dir, sql))
    assert "2021-02-01 through 2021-02-28" in log.text


def test_impact_job_accepts_custom_event_date_and_window(spark, tiny_dir):
    report_df = weekly_sales.weekly_sales_impact_job(
        spark, tiny_dir, event_date=date(2019, 3, 4), window_days=14
    )
    sql = get_reference_sql(weekly_sales.weekly_sales_impact_job).replace(
        "2020-06-15", "2019-03-04"
    )
    assert_same_result(
        report_df, run_sql(tiny_dir, sql.replace("-84 AND 83", "-14 AND 13"))
    )


def test_yearly_impact_windows_extend_into_previous_year(spark, tmp_path):
    weeks = [
        (day, "North", "Retail", "C1", "New", 1, sales)
        for day, sales in [("30/12/19", "80"), ("6/1/20", "100")]
    ]
    data_dir = write_tables(tmp_path, weekly_sales=weeks)
    report_df = weekly_sales.event_impact_by_year(
        spark, data_dir, event_date=date(2020, 1, 1), windows=(7,)
    )
    assert collect_sorted_tuples(report_df) == [(2020, 7, 80, 100, 20, 25)]


def collect_payment_schedule(spark, changes, **options):
    changes_df = make_df(
        spark, SCHEMAS["subscriptions"], [(1, plan, day) for plan, day in changes]
    )
    schedule_df = payment_schedule(changes_df, **options).selectExpr(
        "string(payment_date)", "amount"
    )
    return collect_sorted_tuples(schedule_df)


def test_only_upgrade_from_basic_reduces_annual_price(spark):
    assert collect_payment_schedule(spark, [(1, "2020-10-07"), (3, "2020-10-21")])[
        -1
    ] == ("2020-10-21", Decimal("189.10"))
    assert collect_payment_schedule(spark, [(2, "2020-10-07"), (3, "2020-11-07")])[
        -1
    ] == ("2020-11-07", Decimal("199.00"))


def test_monthly_upgrade_credit_reduces_first_pro_payment(spark):
    schedule = collect_payment_schedule(
        spark, [(1, "2020-11-01"), (2, "2020-11-15")], credit_monthly_upgrade=True
    )
    assert [str(amount) for _, amount in schedule] == ["9.90", "10.00", "19.90"]


def test_billing_days_drift_only_when_enabled(spark):
    changes = [(1, "2020-01-31")]
    cutoff = date(2020, 5, 30)
    assert [
        day[5:] for day, _ in collect_payment_schedule(spark, changes, cutoff=cutoff)
    ] == ["01-31", "02-29", "03-31", "04-30"]
    drifted_schedule = collect_payment_schedule(
        spark, changes, cutoff=cutoff, drift=True
    )
    assert [day[5:] for day, _ in drifted_schedule] == [
        "01-31",
        "02-29",
        "03-29",
        "04-29",
        "05-29",
    ]


def test_node_history_merge_handles_out_of_order_and_duplicate_batches(
    spark, tiny_dir, tmp_path
):
    history_table = node_history_table(spark, str(tmp_path))
    reassignments_df = read_node_periods(spark, tiny_dir)
    for batch in (2, 0, 2, 1):
        merge_node_reassignments(
            history_table,
            reassignments_df.filter(f"pmod(hash(start_date, node_id), 3) = {batch}"),
        )
    assert_same_result(
        history_table.read(),
        run_sql(tiny_dir, get_reference_sql(bank.node_history_merge)),
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_upsert_keeps_latest_valid_rating_per_order(spark, tables, request, tmp_path):
    data_dir = request.getfixturevalue(tables)
    latest_by_order, invalid_count = {}, 0
    for run in run_sql(
        data_dir, "FROM delivery_runs WHERE rating IS NOT NULL"
    ).to_pylist():
        is_delivered = run["cancellation"] in (None, "null", "NaN") or not run[
            "cancellation"
        ].strip(" ")
        if (
            is_delivered
            and 1 <= run["rating"] <= 5
            and None not in (run["order_id"], run["rated_at"])
        ):
            candidate = (run["rated_at"], run["rating"])
            latest_by_order[run["order_id"]] = max(
                candidate, latest_by_order.get(run["order_id"], candidate)
            )
        else:
            invalid_count += 1

    df = delivery.delivery_ratings_upsert(spark, data_dir, output_dir=str(tmp_path))
    assert (
        df.schema.simpleString()
        == "struct<order_id:bigint,rating_id:bigint,rating:int,rated_at:timestamp_ntz>"
    )
    rows = collect_sorted_tuples(df)
    assert {
        order: (rated_at, rating) for order, _, rating, rated_at in rows
    } == latest_by_order
    assert (
        len({rating_id for _, rating_id, _, _ in rows if rating_id > 0})
        == len(rows)
        == len(latest_by_order)
    )
    quarantine_dirs = (tmp_path / "delivery/rejected_ratings").iterdir()
    assert (
        sum(VersionedTable(spark, str(path)).read().count() for path in quarantine_dirs)
        == invalid_count
    )


def test_rating_id_is_stable_across_updates_and_stale_batches(spark, tmp_path):
    def merge_batch(batch_name, *submissions):
        runs = [
            dict(zip(("order_id", "rating", "rated_at"), row, strict=True))
            for row in submissions
        ]
        merge_ratings(
            clean.parse_runs(make_df(spark, SCHEMAS["delivery_runs"], runs)),
            batch_name,
            str(tmp_path),
        )
        return {
            row[0]: row[1:3]
            for row in collect_sorted_tuples(
                get_ratings_table(spark, str(tmp_path)).read()
            )
        }

    first_result = merge_batch("monday", (5, 2, "2021-01-04"))
    second_result = merge_batch("tuesday", (5, 4, "2021-01-05"), (3, 1, "2021-01-05"))
    assert second_result[5] == (first_result[5][0], 4)
    assert second_result[3][0] != second_result[5][0]
    assert merge_batch("monday", (5, 2, "2021-01-04")) == second_result
