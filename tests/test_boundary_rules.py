"""Check each report against hand-computed results on a tiny dataset per domain. All names are fictional.

The rows cover ties, nulls and boundary values, so an incorrectly implemented business rule changes a result.
"""

from datetime import date
from functools import partial

import pytest

from tallyloom.plans import (
    bank,
    delivery,
    restaurant,
    retail,
    subscriptions,
    web,
    weekly_sales,
    wholesale,
)
from tests.support import collect_sorted_tuples, write_all_tables

LOOKUPS = [
    {"id": 1, "kind": "page", "name": "Kelp", "item_no": 1, "category": "Sea"},
    {"id": 2, "kind": "page", "name": "Cod", "item_no": 2, "category": "Sea"},
    {"id": 3, "kind": "page", "name": "Jam", "item_no": 3},
    {"id": 4, "kind": "page", "name": "Checkout"},
    {"id": 5, "kind": "campaign", "start_date": "2020-01-01", "end_date": "2020-02-01"},
    {"id": 6, "kind": "campaign", "start_date": "2020-01-31", "end_date": "2020-02-01"},
    {"id": 9, "kind": "pizza", "name": "Smokehouse", "item_list": "1, 2"},
    {"id": 10, "kind": "store", "name": "Quay", "city": "Port"},
    {
        "id": 11,
        "kind": "dish",
        "name": "Maki",
        "category": "Sushi",
        "price": "10.00",
        "cost": "4.00",
    },
    {
        "id": 12,
        "kind": "dish",
        "name": "Soup",
        "category": "sushi",
        "price": "2.00",
        "cost": "2.50",
    },
    {"id": 13, "kind": "dish", "name": "Tea", "category": "Drinks", "cost": "1.00"},
    {"id": 14, "kind": "dish", "name": "Bun", "price": "0.05", "cost": "0.01"},
    {
        "id": 15,
        "kind": "dish",
        "name": "Water",
        "category": "Free",
        "price": "0.00",
        "cost": "0.10",
    },
    {"id": 16, "kind": "dish", "name": "Rice", "category": "Side", "price": "1.00"},
    *(
        {"id": 20 + n, "kind": "topping", "item_no": n, "name": name}
        for n, name in enumerate(["Kale", "Leek", "Fig"])
    ),
    *({"id": 31 + n, "kind": "Style", "name": name} for n, name in enumerate("ABCD")),
    {"id": 41, "kind": "region", "name": "North"},
    {"id": 42, "kind": "region", "name": "Open"},
]
# Order ID, customer ID, store ID, month and day in 2023, dish ID and quantity.
ORDER_LINES = [
    (20, 1, 10, "01-02", 11, 1),
    (10, 1, 10, "01-31", 12, 2),
    (10, 1, 10, "01-31", 13, 3),
    (11, 1, 10, "02-01", 11, 2),
    (12, 1, 10, "02-01", 99, 9),
    (13, 1, 10, "05-01", 14, 1),
    (31, 2, 77, "03-01", 15, 4),
    (30, 2, 77, "03-01", 99, 1),
    (40, 9, 10, "02-01", 12, -1),
    (50, 3, 10, "05-01", 16, 1),
]
PLAN_CHANGES = {
    1: [(0, "2020-01-01"), (3, "2020-01-30"), (3, "2021-01-01")],
    2: [(2, "2020-01-01"), (0, "2020-01-01"), (1, "2020-01-20"), (3, "2020-01-31")],
    3: [(1, "2020-01-05"), (9, "2020-01-06"), (4, "2020-02-01"), (3, "2020-02-05")],
    4: [(0, "2020-02-29")],
    5: [(9, "2020-01-01")],
}
# Maps (visit ID, cookie ID, event time) to the (page ID, event type) of each event.
WEB_EVENTS = {
    ("v1", "a", "2020-01-31 12:00:00"): [
        (1, 1),
        (1, 1),
        (1, 2),
        (4, 1),
        (99, 3),
        (1, 4),
        (1, 5),
    ],
    ("v2", "b", "2020-01-31 23:59:59"): [(1, 1)],
    ("v2", "b", "2020-02-01 00:00:01"): [(2, 1), (2, 2), (4, 1), (2, 5)],
    ("v3", "b", "2020-02-01 00:00:01"): [(3, 2), (3, 4), (3, 9)],
    ("v4", "x", "2020-02-02 00:00:00"): [(1, 1), (2, 1)],
}
BASKETS = {
    "t1": [31, 31, 32, 33, 34],
    "T1": [32, 33, 34],
    "t2": [31, 33, 34],
    "t3": [99],
}
TABLES = {
    "lookups": LOOKUPS,
    "restaurant_customers": [
        (1, "Ash", "2023-01-01", None, "2023-02-01", None),
        (2, "Bo", "2023-01-01", None, None, "Gold"),
        (3, "Cy", "2023-01-01", None, "2023-01-01", "gold"),
    ],
    "restaurant_lines": [
        (
            line_id,
            order,
            customer,
            store,
            None,
            f"2023-{day}",
            "12:00:00",
            dish,
            quantity,
        )
        for line_id, (order, customer, store, day, dish, quantity) in enumerate(
            ORDER_LINES, 1
        )
    ],
    "pizza_orders": [
        (1, 5, 9, "1", "2, 2", "2021-01-03 23:59:00"),
        (1, 5, 9, "null", "x", "2021-01-04 00:01:00"),
        (2, 5, 8, None, "77", "2021-01-04 00:30:00"),
        (3, 6, 9, "2", None, "2021-01-04 00:40:00"),
        (None, 6, 9, None, None, None),
    ],
    "delivery_runs": [
        (1, 3, "2020-01-04 00:09:00", "10km", "20 mins", "NaN", None, None),
        (1, 3, "2021-01-04 00:10:06", "11 km", "25", None, None, None),
        (2, 3, "pending", None, "9", " ", None, None),
        (3, 3, None, "5", "99", "NULL", None, None),
    ],
    "subscriptions": [
        (customer, *change)
        for customer, changes in PLAN_CHANGES.items()
        for change in changes
    ],
    "weekly_sales": [
        ("7/1/20", "N", "Retail", "C1", "New", 1, "30.00"),
        ("08/01/20", "N", "retail ", "c1", "New", 2, "10.00"),
        ("3/2/20", "N", "Online", "F3", "New", 3, "5.00"),
        ("3/2/20", "N", "Retail", None, "New", 0, "-5.00"),
        ("30/2/20", "N", "Retail", "C1", "New", 9, "99.00"),
    ],
    "bank_transactions": [
        (1, "2020-01-05", "withdrawal", 300),
        *[(1, "2020-01-05", "deposit", 100)] * 2,
        (1, "2020-01-05", "purchase", 50),
        (1, "2020-03-01", "deposit", -5),
        (1, "2020-03-02", "Deposit", 999),
        (2, "2020-01-31", "deposit", 100),
        (2, "2020-02-01", "deposit", 5),
        *[(3, "2020-02-01", "deposit", 15)] * 2,
        (3, "2020-02-03", "reversal", 1),
    ],
    "customer_nodes": [
        *[(1, 41, 1, "2020-01-01", "2020-01-11")] * 2,
        (2, 41, 2, "2020-01-10", "2020-01-08"),
        (2, 41, 3, "2020-02-01", "9999-12-31"),
        (3, 42, 1, "2020-01-01", "9999-12-31"),
        (4, 77, 4, "2020-01-01", "2020-01-31"),
    ],
    "web_users": [
        (1, "a", "2020-01-01"),
        (2, "a", "2020-01-01"),
        (3, "b", "2020-01-01"),
    ],
    "web_events": [
        (v, cookie, *event, 1, ts)
        for (v, cookie, ts), events in WEB_EVENTS.items()
        for event in events
    ],
    "basket_lines": [
        (style, -1, 5, 0, False, txn, "2021-01-01")
        for txn, items in BASKETS.items()
        for style in items
    ],
    "nation": [{"n_nationkey": 1, "n_name": "Isles"}],
    "customer": [{"c_custkey": 1, "c_nationkey": 1}, {"c_custkey": 2}],
    "orders": [
        {"o_orderkey": order, "o_custkey": customer}
        for order, customer in enumerate([1, 1, 1, 2])
    ],
    "lineitem": [
        {"l_orderkey": order, "l_extendedprice": price, "l_discount": 0.5}
        for order, price in [
            (0, 10.0),
            (0, 10.0),
            (1, -4.0),
            (2, float("inf")),
            (2, None),
            (3, 10.0),
        ]
    ],
}

EXPECTED = {
    restaurant.category_margin: "Free 0.00 -0.40 -; Sushi 30.00 18.00 60.00; sushi 2.00 -0.50 -25.00",
    restaurant.customer_spend_and_points: """
        1 Ash 4 34.05 640.50; 2 Bo 1 0.00 0.00; 3 Cy 1 1.00 10.00; 9 - 1 -2.00 -20.00""",
    restaurant.dishes_around_joining: """
        2 1 before 2023-01-31 Soup; 3 1 before 2023-01-31 Tea; 4 1 after 2023-02-01 Maki; 10 3 after 2023-05-01 Rice""",
    restaurant.favourite_dishes: "1 11 Maki 3; 1 13 Tea 3; 2 15 Water 4; 3 16 Rice 1; 9 12 Soup -1",
    restaurant.first_order_dishes: "1 1 20 2023-01-02 Maki; 9 9 40 2023-02-01 Soup; 10 3 50 2023-05-01 Rice",
    restaurant.loyalty_tier_value: "Not a Member 1 0.00 0.00; Silver 1 34.05 34.05; gold 1 1.00 1.00",
    restaurant.member_order_rank: """
        1 10 2023-01-31 N -; 1 11 2023-02-01 Y 1; 1 12 2023-02-01 Y 1; 1 13 2023-05-01 Y 3; 1 20 2023-01-02 N -;
        2 30 2023-03-01 N -; 2 31 2023-03-01 N -; 3 50 2023-05-01 Y 1; 9 40 2023-02-01 N -""",
    restaurant.monthly_revenue_growth: """
        2023-01-01 14.00 -; 2023-02-01 18.00 28.6; 2023-03-01 0.00 -100.0; 2023-05-01 1.05 -""",
    restaurant.pre_membership_spend: "1 3 14.00",
    restaurant.rfm_segments: """
        1 Ash 610 4 34.05 2 3 3 At Risk; 2 Bo 671 1 0.00 1 1 1 Low Value; 3 Cy 610 1 1.00 3 2 2 Low Value""",
    restaurant.store_order_value: "10 Quay Port 6 33.05 5.51",
    restaurant.store_rolling_orders: """
        10 2023-01-02 1 1; 10 2023-01-31 1 2; 10 2023-02-01 3 4; 10 2023-05-01 2 2; 77 2023-03-01 2 2""",
    restaurant.top_dishes: "1 15 Water 4; 2 11 Maki 3; 3 13 Tea 3; 4 12 Soup 1; 5 14 Bun 1",
    restaurant.unmatched_order_lines: "2 3 4",
    delivery.delivered_pizzas_by_type: "9 Smokehouse 2",
    delivery.delivery_duration_range: "9 25 16",
    delivery.largest_delivered_order: "1 2",
    delivery.pizza_changes_by_customer: "5 3 2 1 1; 6 2 0 0 0",
    delivery.pizza_order_volume: """
        hour 00 3 3; hour 23 1 1; month 2021-01 4 3; total all 4 3; week 2020-12-28 1 1; week 2021-01-04 3 3;
        weekday Monday 3 3; weekday Sunday 1 1""",
    delivery.pizzas_by_customer_and_type: "5 9 Smokehouse 2; 6 9 Smokehouse 2",
    delivery.prep_time_by_order_size: "1 1 -; 2 2 10.6",
    delivery.topping_usage: "0 Kale 0 0 0; 1 Leek 0 1 1; 2 Fig 2 1 4",
    subscriptions.days_to_annual_plan: "0 30 1 29.0 114.0; 30 60 2 30.5 114.0; 360 390 1 366.0 114.0",
    subscriptions.plan_after_trial: "2 pro monthly 1 25.0; 3 pro annual 1 25.0; 4 churn 1 25.0",
    subscriptions.plan_downgrades: "1 1",
    partial(
        subscriptions.plan_mix_on_date, as_of=date(2020, 1, 30)
    ): "1 basic monthly 2 66.7; 3 pro annual 1 33.3",
    partial(
        subscriptions.plan_starts_after_date, after=date(2020, 2, 1)
    ): "0 trial 1; 3 pro annual 2",
    subscriptions.plan_transitions: """
        2020-01-01 basic monthly pro annual 1; 2020-01-01 none basic monthly 1; 2020-01-01 none trial 2;
        2020-01-01 pro monthly basic monthly 1; 2020-01-01 trial pro annual 1; 2020-01-01 trial pro monthly 1;
        2020-02-01 basic monthly churn 1; 2020-02-01 churn pro annual 1; 2020-02-01 none trial 1;
        2021-01-01 pro annual pro annual 1""",
    subscriptions.subscription_churn_summary: "4 1 25.0 1 25 3",
    partial(
        subscriptions.subscription_payments_job, cutoff=date(2020, 2, 5)
    ): """
        1 3 pro annual 2020-01-30 199.00 1; 2 1 basic monthly 2020-01-20 9.90 2; 2 2 pro monthly 2020-01-01 19.90 1;
        2 3 pro annual 2020-01-31 189.10 3; 3 1 basic monthly 2020-01-05 9.90 1; 3 3 pro annual 2020-02-05 199.00 2""",
    subscriptions.trial_starts_by_month: "2020-01-01 2; 2020-02-01 1",
    weekly_sales.demographic_share_by_year: "2020 Couples 30.00 75.0; 2020 Families 5.00 12.5; 2020 unknown 5.00 12.5",
    weekly_sales.missing_week_numbers: "; ".join(map(str, [3, 4, *range(6, 54)])),
    weekly_sales.platform_share_by_month: "2020 1 75.0 0.0; 2020 2 - -",
    weekly_sales.weekly_sales_totals: """
        platform Online all 3 5.00; platform Retail all 1 25.00; platform retail  all 2 10.00; region_month N 1 3 40.00;
        region_month N 2 3 0.00; retail_group Young Adults Couples 1 30.00; weekday Monday all 3 0.00;
        weekday Tuesday all 1 30.00; weekday Wednesday all 2 10.00; year 2020 all 6 40.00""",
    bank.balance_growth_share: "2 1 50.00",
    bank.bank_transaction_totals: """
        Deposit 1 999 1 1.00 999.00; deposit 7 330 3 2.33 110.00; purchase 1 50 1 1.00 50.00; reversal 1 1 1 1.00 1.00;
        withdrawal 1 300 1 1.00 300.00""",
    bank.engaged_customers_by_month: "2020-01-01 1",
    bank.monthly_closing_balances: """
        1 2020-01-01 -150 -150; 1 2020-03-01 -5 -155; 2 2020-01-01 100 100; 2 2020-02-01 5 105; 3 2020-02-01 30 30""",
    bank.monthly_interest: """
        2020-01-01 550 0.09 0.09 0.0878; 2020-02-01 150 0.02 0.12 0.0239; 2020-03-01 0 0.00 0.12 0.0""",
    bank.node_reallocation_stats: """
        -1 all 4 4 12.00 10.0 18.0 27.0; 41 North 3 2 6.00 10.0 10.0 10.0; 42 Open 1 1 - - - -""",
    bank.running_balances: """
        1 1 2020-01-05 deposit 100 100; 1 2 2020-01-05 deposit 100 200; 1 3 2020-01-05 purchase 50 150;
        1 4 2020-01-05 withdrawal 300 -150; 1 5 2020-03-01 deposit -5 -155; 2 1 2020-01-31 deposit 100 100;
        2 2 2020-02-01 deposit 5 105; 3 1 2020-02-01 deposit 15 15; 3 2 2020-02-01 deposit 15 30""",
    web.ad_exposure_conversion: """
        Impression + Click 2 2 100.00 1.00 3.00; Impression, No Click 1 0 0.00 1.00 0.00;
        No Impression 1 0 0.00 1.00 3.00""",
    web.campaign_cart_abandonment: "Campaign Period 3 1 33.33; No Campaign 1 1 100.00",
    web.category_funnel_rates: """
        category Sea 5 2 1 1 41.67 50.00; category unknown 0 1 1 0 - 0.00; total all 5 3 2 1 41.67 33.33""",
    web.funnel_leaders: """
        Abandonment Rate 2 Cod 100.00; Most Cart Adds 1 Kelp 1.00; Most Purchases 1 Kelp 1.00; Most Views 1 Kelp 3.00;
        View To Purchase 1 Kelp 33.33""",
    web.page_activity: """
        1 Kelp Sea 4 1 0 1 1 1 6 2; 2 Cod Sea 2 1 0 0 1 2 6 2; 3 Jam - 0 1 0 1 0 4 - -; 4 Checkout - 2 0 0 0 0 3 - -""",
    partial(web.top_engaged_users, count=2): "1 1 3 1 1 1 1; 3 2 3 2 0 1 1",
    web.visit_conversion_by_month: "2020-01 2 1 1 50.00 50.00; 2020-02 2 0 0 0.00 0.00; all 4 1 1 25.00 25.00",
    web.web_events_by_type: "1 Page View 8; 2 Add to Cart 3; 3 Purchase 1; 4 Ad Impression 2; 5 Ad Click 2",
    partial(retail.frequent_product_sets, min_baskets=3): "33,34 2 3",
    retail.product_penetration: "31 A 2 50.00; 32 B 2 50.00; 33 C 3 75.00; 34 D 3 75.00",
    retail.top_product_triple: "31 33 34 A C D 2",
    wholesale.order_value_by_nation: "1 Isles 2 8.0 4.0",
}


def written(value):
    return (
        "-"
        if value is None
        else str(round(value, 4) if isinstance(value, float) else value)
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_all_tables(tmp_path_factory.mktemp("boundaries"), TABLES)


@pytest.mark.parametrize(
    "query", EXPECTED, ids=lambda query: getattr(query, "func", query).__name__
)
def test_report_matches_hand_computed_result(spark, data_dir, query):
    rows = [
        " ".join(map(written, row))
        for row in collect_sorted_tuples(query(spark, data_dir))
    ]
    assert rows == [row.strip() for row in EXPECTED[query].split(";")]
