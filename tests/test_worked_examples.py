"""Tests with hand-calculated expected results for easily misread business rules. All names are fictional."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyloom.plans import (
    bank,
    delivery,
    maintenance,
    restaurant,
    retail,
    subscriptions,
    web,
    weekly_sales,
)
from tests.support import collect_sorted_tuples, write_all_tables, write_tables


def test_first_week_bonus_ends_six_days_after_joining_and_does_not_stack(
    spark, tmp_path
):
    visits = [
        ("2023-05-31", 1),
        ("2023-06-01", 2),
        ("2023-06-07", 1),
        ("2023-06-08", 1),
        ("2023-07-01", 1),
    ]
    data_dir = write_tables(
        tmp_path,
        lookups=[
            {"id": 1, "kind": "dish", "category": "Soup", "price": "1.00"},
            {"id": 2, "kind": "dish", "category": "Sushi", "price": "100.00"},
        ],
        restaurant_customers=[(1, "Ash", "2023-01-01", None, "2023-06-01", None)],
        restaurant_lines=[
            (i, i, 1, 1, None, day, "12:00:00", dish_id, 1)
            for i, (day, dish_id) in enumerate(visits)
        ],
    )
    assert collect_sorted_tuples(restaurant.member_points(spark, data_dir)) == [
        (1, 2000 + 20 + 10)
    ]


@pytest.fixture
def pizzeria(tmp_path):
    topping_names = ["Leek", "Fig", "Kale"]
    toppings = [
        {"id": i, "kind": "topping", "item_no": i, "name": name}
        for i, name in enumerate(topping_names)
    ]
    return write_tables(
        tmp_path,
        lookups=[
            *toppings,
            {"id": 9, "kind": "pizza", "name": "Smokehouse", "item_list": "0, 1"},
        ],
        pizza_orders=[
            (1, 5, 9, "0", "2, 1", "2021-01-08 21:00:00"),
            (1, 5, 9, "null", "", "2021-01-08 21:00:00"),
            (2, 5, 9, "1,0", None, "2021-01-09 12:00:00"),
        ],
        delivery_runs=[
            (1, 3, "2020-01-08 21:10:27", "23.4 km", "15 minute", "NaN", 4, None),
            (2, 3, "null", "null", "null", "Kitchen closed", None, None),
        ],
    )


def test_pizza_labels_and_ingredient_lists_reflect_exclusions_and_extras(
    spark, pizzeria
):
    assert collect_sorted_tuples(delivery.pizza_line_labels(spark, pizzeria)) == [
        (1, "Smokehouse"),
        (1, "Smokehouse - Exclude Leek - Extra Fig, Kale"),
        (2, "Smokehouse - Exclude Fig, Leek"),
    ]
    expected_ingredients = [
        (1, "Smokehouse: 2xFig, Kale"),
        (1, "Smokehouse: Fig, Leek"),
    ]
    assert (
        collect_sorted_tuples(delivery.pizza_ingredient_lists(spark, pizzeria))
        == expected_ingredients
    )


def test_pickup_with_wrong_year_is_corrected_and_included_in_revenue(spark, pizzeria):
    timestamps = (datetime(2021, 1, 8, 21), datetime(2021, 1, 8, 21, 10, 27))
    expected_report = [
        (5, 1, 3, 4, *timestamps, Decimal("10.5"), 15, Decimal("93.6"), 2)
    ]
    assert (
        collect_sorted_tuples(delivery.delivery_report_job(spark, pizzeria))
        == expected_report
    )
    assert collect_sorted_tuples(delivery.delivery_net_revenue(spark, pizzeria)) == [
        (24, 26, Decimal("7.02"), Decimal("16.98"))
    ]


def test_plan_mix_forward_fills_months_without_changes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        subscriptions=[
            (1, 4, "2020-03-31"),
            (1, 0, "2020-01-05"),
            (1, 1, "2020-01-12"),
        ],
    )
    expected_journey = (
        "trial on 2020-01-05 -> basic monthly on 2020-01-12 -> churn on 2020-03-31"
    )
    assert collect_sorted_tuples(
        subscriptions.subscription_journeys(spark, data_dir)
    ) == [(1, expected_journey)]
    plan_mix = collect_sorted_tuples(
        subscriptions.plan_mix_by_month(spark, data_dir).select("as_of", "plan_id")
    )
    assert plan_mix == [
        (date(2020, 1, 31), 1),
        (date(2020, 2, 29), 1),
        (date(2020, 3, 31), 4),
    ]


def test_average_transaction_size_reports_unweighted_and_weighted_means(
    spark, tmp_path
):
    rows = [
        ("6/1/20", "North", "Retail", None, "New", count, sales)
        for count, sales in [(1, "100"), (99, "100")]
    ]
    result_df = weekly_sales.average_transaction_size(
        spark, write_tables(tmp_path, weekly_sales=rows)
    )
    assert collect_sorted_tuples(result_df) == [
        (2020, "Retail", Decimal("50.51"), Decimal("2.00"))
    ]


def test_daily_interest_compounds_to_six_percent_annually_and_skips_negative_balances(
    spark, tmp_path
):
    transactions = [
        (1, "2021-01-01", "deposit", 1000),
        (2, "2021-12-31", "withdrawal", 50),
    ]
    statements = collect_sorted_tuples(
        bank.daily_compound_interest(
            spark, write_tables(tmp_path, bank_transactions=transactions)
        )
    )
    assert sum(interest for _, _, interest, _ in statements) == pytest.approx(60)
    assert [
        closing_balance for *_, closing_balance in statements[-2:]
    ] == pytest.approx([1060, -50])


def test_trailing_30_day_allocation_for_march_counts_january_31_deposit_for_29_days(
    spark, tmp_path
):
    transactions = [
        (1, "2021-01-31", "deposit", 300),
        (2, "2021-03-15", "withdrawal", 900),
    ]
    result_df = bank.trailing_30_day_allocation(
        spark, write_tables(tmp_path, bank_transactions=transactions)
    )
    assert collect_sorted_tuples(result_df) == [
        (date(2021, 2, 1), 1, 10),
        (date(2021, 3, 1), 1, 290),
        (date(2021, 4, 1), 1, 300),
    ]


def test_as_of_join_falls_back_to_outer_period_after_nested_period_ends(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        customer_nodes=[
            (1, 7, 1, "2020-01-05", "9999-12-31"),
            (1, 7, 2, "2020-01-10", "2020-01-15"),
        ],
        bank_transactions=[
            (1, f"2020-01-{day:02}", "deposit", day) for day in (4, 5, 15, 16)
        ],
    )
    result_df = bank.transactions_by_node_as_of(spark, data_dir).select(
        "node_id", "net_amount"
    )
    assert collect_sorted_tuples(result_df) == [(-1, 4), (1, 5 + 16), (2, 15)]


def test_purchase_applies_to_all_cart_items_in_same_visit(spark, tmp_path):
    events = [
        ("buys", 1, 1),
        ("buys", 1, 2),
        ("buys", 1, 2),
        ("buys", 9, 3),
        ("leaves", 1, 2),
        ("looks", 1, 1),
    ]
    data_dir = write_tables(
        tmp_path,
        lookups=[{"id": 1, "kind": "page", "name": "Kelp", "item_no": 5}],
        web_events=[
            (visit_id, "a", page_id, event_type, 1, "2020-01-01")
            for visit_id, page_id, event_type in events
        ],
    )
    assert collect_sorted_tuples(web.web_funnel_job(spark, data_dir)) == [
        (1, 5, "Kelp", None, 2, 2, 1, 1)
    ]
    assert collect_sorted_tuples(web.top_purchased_products(spark, data_dir)) == [
        (1, 1, "Kelp", 2)
    ]


def test_top_level_revenue_share_includes_unmatched_lines_in_denominator(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        lookups=[
            {"id": 1, "kind": "Category", "name": "Outdoor"},
            {"id": 2, "kind": "Segment", "name": "Coats", "parent_id": 1},
            {
                "id": 3,
                "kind": "Style",
                "name": "Rust Wool",
                "parent_id": 2,
                "price": "99.00",
            },
        ],
        basket_lines=[
            (3, 2, 50, 25, True, "t", "2021-01-01"),
            (404, 1, 25, 0, True, "t", "2021-01-01"),
        ],
    )
    assert (
        retail.product_details_job(spark, data_dir).first().product_name
        == "Rust Wool Coats - Outdoor"
    )
    rollup_df = retail.product_tree_rollup(spark, data_dir).select(
        "depth", "net_revenue", "pct_of_parent_revenue"
    )
    assert collect_sorted_tuples(rollup_df) == [(0, 75, 75), (1, 75, 100), (2, 75, 100)]


def test_runner_starts_ignore_pickups_without_matching_order(spark, tmp_path):
    pickups = [
        (404, "2020-02-07 12:00:00"),
        (1, "2020-01-07 23:59:59"),
        (1, "2021-01-08 00:00:00"),
    ]
    data_dir = write_tables(
        tmp_path,
        pizza_orders=[{"order_id": 1, "order_time": "2021-01-07 23:00:00"}],
        delivery_runs=[
            {"order_id": order_id, "runner_id": 3, "pickup_time": time}
            for order_id, time in pickups
        ],
    )
    assert collect_sorted_tuples(delivery.runner_starts_by_week(spark, data_dir)) == [
        (date(2021, 1, 1), 1)
    ]


def test_delivery_speed_is_rounded_only_once(spark, tmp_path):
    runs = [
        {"order_id": i, "distance": km, "duration": "60"}
        for i, km in enumerate(["0.0499999999", "0.05"])
    ]
    speeds_df = delivery.delivery_speeds(
        spark, write_tables(tmp_path, delivery_runs=runs)
    )
    assert collect_sorted_tuples(
        speeds_df.selectExpr("order_id", "string(speed_kmh)")
    ) == [(0, "0.0"), (1, "0.1")]


def test_shared_cookie_counts_once_per_user(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        web_users=[
            (1, "shared", "2020-01-01"),
            (2, "shared", "2020-01-01"),
            (3, "idle", "2020-01-01"),
        ],
        web_events=[
            ("v", cookie_id, 1, 1, 1, "2020-01-01")
            for cookie_id in ("shared", "shared", "stranger")
        ],
    )
    assert collect_sorted_tuples(web.web_user_summary(spark, data_dir)) == [
        (3, 2, 1, Decimal("1.00"))
    ]


def test_loyalty_impact_treats_join_date_as_post_membership_and_weights_members_equally(
    spark, tmp_path
):
    lines = [
        (1, 1, "2023-05-31", 1),
        (1, 2, "2023-06-01", 1),
        (1, 2, "2023-06-01", 1),
        (1, 3, "2023-06-02", 1),
    ]
    lines += [(2, 4, "2023-07-01", 10), (3, 5, "2023-07-01", 99)]
    data_dir = write_tables(
        tmp_path,
        lookups=[{"id": 1, "kind": "dish", "price": "1.00"}],
        restaurant_customers=[
            (i, "Ash", "2023-01-01", None, "2023-06-01" if i < 3 else None, None)
            for i in (1, 2, 3)
        ],
        restaurant_lines=[
            (i, order_id, customer_id, 1, None, day, "", 1, qty)
            for i, (customer_id, order_id, day, qty) in enumerate(lines)
        ],
    )
    assert collect_sorted_tuples(restaurant.loyalty_impact(spark, data_dir)) == [
        ("post_membership", 2, Decimal("1.50"), Decimal("5.75")),
        ("pre_membership", 1, 1, 1),
    ]


def test_cohort_retention_uses_calendar_months_and_skips_months_without_orders(
    spark, tmp_path
):
    visits = [
        (1, "2023-12-31"),
        (1, "2024-01-01"),
        (1, "2024-01-02"),
        (2, "2023-12-01"),
        (2, "2024-03-31"),
    ]
    visits += [(3, "2023-12-15"), (3, "2024-03-01"), (4, "2024-01-31")]
    lines = [
        (i, i, customer_id, 1, None, day, "", 404, 0)
        for i, (customer_id, day) in enumerate(visits)
    ]
    assert collect_sorted_tuples(
        restaurant.cohort_retention(
            spark, write_tables(tmp_path, restaurant_lines=lines)
        )
    ) == [
        (date(2023, 12, 1), 0, 3, 3, 100),
        (date(2023, 12, 1), 1, 1, 3, Decimal("33.3")),
        (date(2023, 12, 1), 3, 2, 3, Decimal("66.7")),
        (date(2024, 1, 1), 0, 1, 1, 100),
    ]


def test_visit_is_attributed_to_all_campaigns_active_at_visit_start(spark, tmp_path):
    campaigns = [(1, "2020-01-01", "2020-01-10"), (2, "2020-01-10", "2020-01-12")]
    events = [("both", 2, "2020-01-10 00:00:00"), ("both", 3, "2020-01-13 00:00:00")]
    events += [("late", 2, "2020-01-12 00:00:01"), ("late", 4, "2020-01-12 00:00:02")]
    data_dir = write_tables(
        tmp_path,
        lookups=[
            {"id": i, "kind": "campaign", "start_date": start, "end_date": end}
            for i, start, end in campaigns
        ],
        web_users=[(1, "a", "2020-01-01"), (2, "a", "2020-01-01")],
        web_events=[
            (visit_id, "a", 1, event_type, 1, time)
            for visit_id, event_type, time in events
        ],
    )
    rate_columns = [
        "click_through_rate_pct",
        "purchase_rate_pct",
        "abandonment_rate_pct",
    ]
    result_df = web.campaign_performance(spark, data_dir).select(
        "campaign_id", "total_visits", *rate_columns
    )
    assert collect_sorted_tuples(result_df) == [
        (-1, 2, 0, 0, 100),
        (1, 2, None, 100, 0),
        (2, 2, None, 100, 0),
    ]


def test_period_audit_accepts_contiguous_periods_and_flags_overlaps_and_gaps(
    spark, tmp_path
):
    end_dates = {1: "2020-01-09", 2: "2020-01-10", 3: "2020-01-08", 4: "2019-12-31"}
    periods = [
        (customer_id, 1, 1, "2020-01-01", end) for customer_id, end in end_dates.items()
    ]
    periods += [
        (customer_id, 1, 2, "2020-01-10", "9999-12-31")
        for customer_id in (1, 2, 3, 4, 5, 5)
    ]
    audit_df = bank.node_period_audit(
        spark, write_tables(tmp_path, customer_nodes=periods)
    )
    assert collect_sorted_tuples(audit_df) == [
        (2, 2, 1, 0, 1, 0),
        (3, 2, 1, 0, 0, 1),
        (4, 2, 1, 1, 0, 0),
        (5, 2, 2, 0, 1, 0),
    ]


def test_any_member_line_marks_basket_as_member_and_quartiles_are_interpolated(
    spark, tmp_path
):
    lines = [(1, 2, 10, 50, True, "a"), (1, 1, 10, 0, False, "a")]
    lines += [(1, 1, 10, 120, False, "b"), (2, 1, 40, 0, False, "c")]
    data_dir = write_tables(
        tmp_path, basket_lines=[(*line, "2021-01-01") for line in lines]
    )
    assert collect_sorted_tuples(retail.basket_statistics(spark, data_dir)) == [
        ("All", 3, 100, 5, 80, 22, 1, Decimal("7.33"), Decimal("19.33"), 9, 20, 30),
        ("Member", 1, Decimal("33.33"), 3, 30, 10, 1, 10, 20, 20, 20, 20),
        ("Non-Member", 2, Decimal("66.67"), 2, 50, 12, 1, 6, 19, 8.5, 19, 29.5),
    ]


def test_top_sellers_include_ties_within_group_but_not_overall(spark, tmp_path):
    styles = [
        {"id": i, "kind": "Style", "parent_id": 9, "price": "1.00"} for i in (1, 2, 3)
    ]
    data_dir = write_tables(
        tmp_path,
        lookups=[{"id": 9, "kind": "Category", "name": "Outdoor"}, *styles],
        basket_lines=[
            (*sale, True, "t", "2021-01-01")
            for sale in [(1, 5, 1, 0), (2, 1, 50, 99), (3, 5, 10, 0)]
        ],
    )
    result_df = retail.top_sellers(spark, data_dir, count=1).select("scope", "prod_id")
    assert collect_sorted_tuples(result_df) == [
        ("category", 1),
        ("category", 3),
        ("overall", 2),
    ]


def test_nulls_violate_only_not_null_constraints_and_all_duplicate_rows_are_counted(
    spark, tmp_path
):
    tables = {
        "pizza_orders": [{"order_id": 1}, {"order_id": 1, "pizza_id": 404}],
        "delivery_runs": [
            {"order_id": order_id, "rating": rating}
            for order_id, rating in [(1, 5), (1, 6), (2, 1), (None, None)]
        ],
        "web_events": [
            ("v", "a", 1, 1, seq_num, "2020-01-01") for seq_num in (1, 1, 1, 2)
        ],
    }
    audit_df = maintenance.constraint_audit(
        spark, write_all_tables(tmp_path, tables)
    ).filter("violations > 0")
    assert dict(collect_sorted_tuples(audit_df)) == {
        "order_filled": 2,
        "pizza_known": 1,
        "run_unique": 2,
        "run_order_known": 1,
        "rating_range": 1,
        "cookie_known": 4,
        "sequence_unique": 3,
    }


def test_interest_compounds_in_chronological_order_over_ten_years(spark, tmp_path):
    transactions = [(1, "2011-01-01", "deposit", 1000), (1, "2020-12-31", "deposit", 0)]
    statements = collect_sorted_tuples(
        bank.daily_compound_interest(
            spark, write_tables(tmp_path, bank_transactions=transactions)
        )
    )
    assert [month for _, month, _, _ in statements] == [
        date(2011 + i // 12, i % 12 + 1, 1) for i in range(120)
    ]
    assert statements[-1][3] == pytest.approx(1000 * 1.06 ** (3653 / 365))


def test_storage_follows_node_reassignment_and_is_zero_for_negative_balance(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        customer_nodes=[
            (1, 7, 1, "2019-01-01", "2020-01-02"),
            (1, 7, 2, "2020-01-04", "9999-12-31"),
        ],
        bank_transactions=[
            (1, "2020-01-01", "deposit", 5),
            (1, "2020-01-05", "purchase", 9),
        ],
    )
    result_df = bank.node_storage_job(spark, data_dir).selectExpr(
        "day(day)", "node_id", "storage_gb", "moved_in_gb"
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 5, 0),
        (2, 1, 5, 0),
        (3, -1, 5, 5),
        (4, 2, 5, 5),
        (5, 2, 0, 0),
    ]


@pytest.fixture
def subscribers(tmp_path):
    plan_changes = [
        (1, 0, "2020-01-01"),
        (1, 2, "2020-01-08"),
        (1, 3, "2020-03-01"),
        (2, 0, "2020-01-01"),
    ]
    plan_changes += [
        (3, 2, "2020-01-21"),
        (3, 4, "2020-01-31"),
        (4, 1, "2020-01-31"),
        (4, 4, "2020-03-01"),
    ]
    return write_tables(tmp_path, subscriptions=plan_changes)


def test_recurring_revenue_uses_month_end_snapshots_and_treats_switch_to_annual_as_contraction(
    spark, subscribers
):
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            subscriptions.recurring_revenue_job(spark, subscribers)
        )
    ] == [
        (2, Decimal("357.60"), Decimal("357.60"), 0, 0, 0, None, 50),
        (2, Decimal("357.60"), 0, 0, 0, 0, 0, None),
        (1, 199, 0, 0, Decimal("-39.80"), Decimal("-118.80"), 50, None),
    ]


def test_duplicate_plan_change_does_not_double_count_revenue(spark, tmp_path):
    data_dir = write_tables(tmp_path, subscriptions=[(1, 3, "2020-01-01")] * 2)
    revenue_df = subscriptions.recurring_revenue_job(spark, data_dir)
    assert collect_sorted_tuples(
        revenue_df.select("paying_customers", "recurring_revenue", "new_revenue")
    ) == [(1, 199, 199)]


def test_survival_groups_by_first_paid_plan_and_keeps_subscribers_at_risk_until_censored(
    spark, subscribers
):
    expected_curves = [
        (1, 30, 1, 1, 0, 0.0),
        (2, 10, 2, 1, 0, 0.5),
        (2, 53, 1, 0, 1, 0.5),
    ]
    assert (
        collect_sorted_tuples(subscriptions.subscriber_survival(spark, subscribers))
        == expected_curves
    )


def test_tied_or_out_of_order_events_do_not_advance_funnel(spark, tmp_path):
    view = (1, 1)
    add_to_cart = (1, 2)
    checkout = (2, 1)
    purchase = (404, 3)
    events_by_visit = {
        "whole": [
            (purchase, 1),
            (view, 2),
            (add_to_cart, 3),
            (checkout, 4),
            (purchase, 5),
            (checkout, 6),
        ],
        "tied": [(view, 1), (add_to_cart, 1), (checkout, 2), (purchase, 3)],
        "bought too early": [
            (view, 1),
            (checkout, 2),
            (add_to_cart, 3),
            (purchase, 4),
            (checkout, 5),
        ],
        "no view": [(add_to_cart, 1)],
    }
    data_dir = write_tables(
        tmp_path,
        lookups=[
            {"id": 1, "kind": "page", "item_no": 5},
            {"id": 2, "kind": "page", "name": "Checkout"},
        ],
        web_events=[
            (visit_id, "a", *event, seq_num, "2020-01-01")
            for visit_id, events in events_by_visit.items()
            for event, seq_num in events
        ],
    )
    steps = collect_sorted_tuples(web.visit_funnel_dropoff(spark, data_dir))
    assert [row[2:] for row in steps] == [
        (4, None, None),
        (3, 1, 25),
        (2, 1, Decimal("33.33")),
        (2, 0, 0),
        (1, 1, 50),
    ]


def test_cookie_maps_to_nearest_user_with_ties_broken_by_lowest_user_id(
    spark, tmp_path
):
    visits = ["ab", "bc", "cd", "de", "cf", "fg", "gc", "xy"]
    data_dir = write_tables(
        tmp_path,
        web_users=[
            (user_id, cookie_id, "2020-01-01")
            for user_id, cookie_id in [(9, "a"), (8, "a"), (1, "e"), (5, "z")]
        ],
        web_events=[
            (visit_id, cookie_id, 1, 1, 1, "2020-01-01")
            for visit_id in visits
            for cookie_id in visit_id
        ],
    )
    bridge = {
        cookie_id: (user_id, hops)
        for cookie_id, user_id, hops, _ in collect_sorted_tuples(
            web.user_cookie_bridge_job(spark, data_dir)
        )
    }
    assert [bridge[cookie_id] for cookie_id in "abcdefgxz"] == [
        *[(8, 0), (8, 1), (1, 2), (1, 1), (1, 0), (1, 3), (1, 3)],
        (None, None),
        (5, 0),
    ]
