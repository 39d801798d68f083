"""Small source tables covering edge cases. All names and malformed strings are synthetic test data."""

import random

LOOKUPS = [
    {"id": 1, "kind": "store", "name": "Quay", "city": "Port"},
    {"id": 2, "kind": "store"},
    {
        "id": 11,
        "kind": "dish",
        "name": "Maki",
        "category": "Sushi",
        "price": "10.05",
        "cost": "4.00",
    },
    {
        "id": 12,
        "kind": "dish",
        "name": "Maki",
        "category": "sushi",
        "price": "0.01",
        "cost": "0.02",
    },
    {"id": 13, "kind": "dish", "name": "Broth", "category": "Soup"},
    {"id": 14, "kind": "dish", "price": "9999.99"},
    {
        "id": 15,
        "kind": "dish",
        "name": "Water",
        "category": "Free",
        "price": "0.00",
        "cost": "0.10",
    },
    {"id": 16, "kind": "dish", "name": "Tea", "category": "Drinks", "price": "2.50"},
    {"id": 20, "kind": "topping", "item_no": 1},
    {"id": 21, "kind": "topping", "name": "Fig", "item_no": 1},
    {"id": 22, "kind": "topping", "name": "Second Fig", "item_no": 1},
    {"id": 23, "kind": "topping", "name": "anise", "item_no": 2},
    {"id": 24, "kind": "topping", "name": "Épice", "item_no": 3},
    {"id": 25, "kind": "topping", "name": "Fig", "item_no": 4},
    {"id": 26, "kind": "topping", "name": "Unnumbered"},
    {"id": 27, "kind": "topping", "name": "Negative", "item_no": -5},
    {"id": 28, "kind": "topping", "name": "", "item_no": 0},
    {"id": 29, "kind": "topping", "item_no": 7},
    {"id": 31, "kind": "pizza", "name": "Smokehouse", "item_list": "1, 2,2, 99"},
    {"id": 32, "kind": "pizza", "name": "Bare"},
    {"id": 33, "kind": "pizza", "item_list": "3,4"},
    {"id": 34, "kind": "pizza", "name": 'Two, "Figs"', "item_list": "4,x,1,,7"},
    {"id": 41, "kind": "region", "name": "North"},
    {"id": 42, "kind": "region"},
    {"id": 43, "kind": "region", "name": "Only open"},
    {"id": 51, "kind": "page", "name": "Checkout"},
    {"id": 52, "kind": "page", "name": "Receipt"},
    {"id": 53, "kind": "page", "name": "Kelp", "item_no": 1, "category": "Sea"},
    {"id": 54, "kind": "page", "name": "Cod, dried", "item_no": 1, "category": "Sea"},
    {"id": 55, "kind": "page", "item_no": 3},
    {"id": 56, "kind": "page", "name": "Checkout", "item_no": 4, "category": "unknown"},
    {
        "id": 57,
        "kind": "page",
        "name": "Advertised only",
        "item_no": 5,
        "category": "all",
    },
    {"id": 58, "kind": "page", "name": "Never seen", "item_no": 6, "category": "Sea"},
    {
        "id": 61,
        "kind": "campaign",
        "name": "Winter",
        "start_date": "2020-01-10",
        "end_date": "2020-03-01",
    },
    {
        "id": 62,
        "kind": "campaign",
        "name": "Inside",
        "start_date": "2020-02-10",
        "end_date": "2020-02-12",
    },
    {
        "id": 63,
        "kind": "campaign",
        "start_date": "2020-03-01",
        "end_date": "2020-03-09",
    },
    {
        "id": 64,
        "kind": "campaign",
        "name": "Reversed",
        "start_date": "2020-02-20",
        "end_date": "2020-02-15",
    },
    {"id": 65, "kind": "campaign", "name": "No end", "start_date": "2020-01-01"},
    {
        "id": 66,
        "kind": "campaign",
        "name": "Instant",
        "start_date": "2020-05-05",
        "end_date": "2020-05-05",
    },
    {"id": 100, "kind": "Category", "name": "Outdoor"},
    {"id": 101, "kind": "Segment", "name": "Coats", "parent_id": 100},
    {"id": 102, "kind": "Segment", "name": "Coats", "parent_id": 101},
    {"id": 103, "kind": "Category", "parent_id": 102},
    {"id": 104, "kind": "Segment", "name": "Orphan", "parent_id": 9999},
    {"id": 105, "kind": "Segment", "name": "Loop", "parent_id": 106},
    {"id": 106, "kind": "Segment", "name": "Pool", "parent_id": 105},
    {"id": 107, "kind": "Segment"},
    *(
        {
            "id": 110 + n,
            "kind": "Segment",
            "name": f"Deep {n}",
            "parent_id": 109 + n if n else 100,
        }
        for n in range(12)
    ),
    {"id": 201, "kind": "Style", "name": "Rust", "parent_id": 101, "price": "20.00"},
    {"id": 202, "kind": "Style", "name": "Moss", "parent_id": 101, "price": "30.00"},
    {"id": 203, "kind": "Style", "parent_id": 102, "price": "5.50"},
    {"id": 204, "kind": "Style", "name": "Nested", "parent_id": 103, "price": "1.00"},
    {"id": 205, "kind": "Style", "name": "Lost", "parent_id": 104, "price": "1.00"},
    {"id": 206, "kind": "Style", "name": "Dizzy", "parent_id": 105, "price": "1.00"},
    {"id": 207, "kind": "Style", "name": "Alone", "price": "1.00"},
    {"id": 208, "kind": "Style", "name": "Unpriced", "parent_id": 101},
    {
        "id": 209,
        "kind": "Style",
        "name": "Below a style",
        "parent_id": 201,
        "price": "2.00",
    },
    {
        "id": 210,
        "kind": "Style",
        "name": "Own parent",
        "parent_id": 210,
        "price": "2.00",
    },
    {"id": 211, "kind": "Style", "name": "Deepest", "parent_id": 121, "price": "2.00"},
    {
        "id": 212,
        "kind": "Style",
        "name": "Below a store",
        "parent_id": 1,
        "price": "2.00",
    },
    {"id": 213, "kind": "Style", "parent_id": 107, "price": "2.00"},
]

RESTAURANT_CUSTOMERS = [
    (1, "Ash", "2023-01-01", "Port", "2023-06-20", "Gold"),
    (2, "Ash", "2023-01-01", None, None, "Gold"),
    (3, "Bo", "2023-01-01", None, "2023-01-31", None),
    (4, "Cy", "2023-01-01", None, "2025-01-01", "gold"),
    (5, "Never orders", "2023-01-01", None, "2023-01-01", "Silver"),
    (6, "Di", "2023-01-01", "", "2023-03-01", "Not a Member"),
]

RESTAURANT_LINES = [
    (item, order, customer, store, None, day, "12:00:00", dish, quantity)
    for item, (order, customer, store, day, dish, quantity) in enumerate(
        [
            (9, 1, 1, "2023-01-01", 11, 1),
            (9, 1, 1, "2023-01-01", 11, 2),
            (10, 1, 1, "2023-01-01", 12, 3),
            (8, 1, 1, "2023-06-19", 999, 1),
            (11, 1, 1, "2023-06-20", 16, 1),
            (12, 1, 2, "2023-06-20", 13, 0),
            (13, 1, 1, "2023-06-26", 16, 1),
            (14, 1, 1, "2023-06-27", 16, 1),
            (14, 1, 1, "2023-06-30", 11, -1),
            (15, 1, 77, "2023-07-01", 11, 1),
            (20, 2, 1, "2023-01-30", 999, 5),
            (21, 2, 1, "2023-01-31", 14, -1),
            (30, 3, 1, "2023-01-31", 14, 70000),
            (31, 3, 2, "2023-03-31", 15, 4),
            (31, 4, 2, "2023-04-01", 12, 1),
            (41, 4, 2, "2025-02-01", 12, 1),
            (50, 99, 1, "2024-02-29", 13, 1),
            (60, 6, 11, "2023-03-02", 15, 0),
            (61, 6, 1, "2023-03-03", 201, 1),
        ]
    )
]

PIZZA_ORDERS = [
    (1, 7, 31, "2", "1, 1,2", "2021-03-14 01:30:00"),
    (1, 7, 31, "2", "1, 1,2", "2021-03-14 01:30:00"),
    (1, 5, 34, None, "0, 4", "2021-03-14 02:30:00.250000"),
    (1, None, 32, "null", "NaN", None),
    (2, 7, 32, " ", ",3,,2 ,x", "2021-02-28 23:59:59.500000"),
    (3, 8, 33, "1 2", "1234567890,000000003", "2021-01-03 20:00:00"),
    (3, 8, 999, "-1,+2,3.0", "1\n,\t2,٣,4", "2021-01-04 00:00:00"),
    (4, 8, 31, "1,2", "", None),
    (5, 9, 34, "4,1,3,3", "99", "2021-06-01 10:00:00"),
    (5, 9, 34, "Z", "é", "2021-06-01 10:00:00"),
    (5, 9, 34, "a", "1", "2021-06-01 10:00:00"),
    (6, 9, 31, "", "", "2021-06-02 10:00:00"),
    (None, 9, 31, "1", "3", "2021-01-01 00:00:00"),
    (None, None, None, None, None, None),
]

DELIVERY_RUNS = [
    (1, 1, "2021-03-14 03:30:03", "6.1 KM", "14 mins", None, 5, "2021-03-15 10:00:00"),
    (1, 1, "2021-03-14 03:30:03", "6.1 KM", "14 mins", None, 3, "2021-03-15 10:00:00"),
    (1, 2, "2021-03-14 02:30:00", ".8km", "0", "  ", 1, "2021-03-14 10:00:00"),
    (1, 2, "2021-03-14 07:30:00", "5.", "1h 05", "NaN", 10, "2021-03-16 10:00:00"),
    (1, 2, "2021-03-14 07:30:01", "0.0495", "60", "", 0, None),
    (2, 1, "2020-02-29 00:10:00", "7,5 km", "99999999999", "null", 4, None),
    (
        2,
        1,
        "2021-03-01 00:00:00",
        "1234567890123456",
        "007",
        "null",
        2,
        "2021-03-01 01:00:00.000001",
    ),
    (3, None, "2021-01-04 02:00:00", "1.2.5km", "n/a", None, None, None),
    (3, 3, "2021-02-30 10:00:00", ".", "", None, None, None),
    (3, 3, "2021-01-04 24:00:00", "", None, None, None, None),
    (3, 3, "2021-1-4 10:00:00", None, "٣", None, None, None),
    (3, 3, "2021-01-04 01:00:00\n", "-3", "-4", None, None, None),
    (3, 3, "2021-01-04T01:00:00", "1e2", "1.5", None, None, None),
    (4, 4, "2020-06-01 10:00:00", "1.0005", "3", None, 3, "2021-06-01 00:00:00"),
    (
        5,
        5,
        "2021-06-01 10:05:00",
        "3",
        "3",
        ' said "no",\r\nthen\\ left\n',
        4,
        "2021-06-01 00:00:00",
    ),
    (5, 5, "2021-06-01 10:05:00", "3", "3", "NULL", None, None),
    (5, 5, "2021-06-01 10:05:00", "3", "3", " null", None, None),
    (5, 5, "2021-06-01 10:05:00", "3", "3", "\t", None, None),
    (-77, 4, "2020-01-01 00:00:00", "2km", "5", None, 2, "2021-01-01 00:00:00"),
    (None, 4, "2020-01-01 00:10:00", "2km", "5", None, 2, "2021-01-01 00:00:00"),
    (None, None, None, None, None, None, None, None),
]

SUBSCRIPTIONS = [
    *(
        (1, plan, day)
        for plan, day in [
            (0, "2020-01-24"),
            (1, "2020-01-31"),
            (3, "2020-04-30"),
            (4, "2021-04-30"),
        ]
    ),
    *(
        (2, plan, day)
        for plan, day in [
            (1, "2020-03-05"),
            (2, "2020-03-05"),
            (1, "2020-05-05"),
            (2, "2020-06-06"),
        ]
    ),
    *(
        (3, plan, day)
        for plan, day in [
            (0, "2019-11-01"),
            (4, "2019-11-08"),
            (3, "2020-12-31"),
            (4, "2020-12-31"),
        ]
    ),
    *(
        (4, plan, day)
        for plan, day in [
            (1, "2020-08-31"),
            (9, "2020-09-15"),
            (3, "2020-10-30"),
            (3, "2020-11-29"),
        ]
    ),
    *((5, plan, day) for plan, day in [(2, "2020-11-30"), (4, "2021-03-31")]),
    (6, 9, "2022-01-01"),
    (7, -1, "2018-01-01"),
    (8, 0, "2021-01-01"),
    (9, 1, "2020-12-31"),
]

BAD_DATES = [
    "29/2/19",
    "31/4/20",
    "0/1/20",
    "1/13/20",
    "",
    "1/1/2020",
    "2020-01-01",
    " 1/1/20",
    "1/1/20\n",
    "1/1/2",
]

WEEKLY_SALES = [
    ("15/6/20", "North", "Retail", "C1", "New", 8, "1.00"),
    ("15/6/20", "North", "Retail", "C1", "New", 8, "1.00"),
    ("14/06/20", "North", "Online", "F4", "New", 8, "-1.00"),
    ("23/3/20", "North", "retail ", "c1", "Guest", 0, "10.00"),
    ("22/3/20", "South", "Retail", "F5", "Guest", 3, "100.00"),
    ("6/9/20", "South", "Retail", "C2 ", "Guest", -3, "100.00"),
    ("07/09/20", "South", "Retail", None, "Guest", 2147483647, "99999999.99"),
    ("18/5/20", "East", "Retail", "", "all", 1, "0.00"),
    ("12/7/20", "East", "Retail", "null", "all", 1, "5.00"),
    ("17/5/19", "East", "Online", "F", "New", 0, "5.00"),
    ("20/5/19", "East", "Retail", "3", "New", 0, "-5.00"),
    ("15/6/18", "East", "Online", "FC2", "New", 2, "0.01"),
    ("31/12/99", "", "Retail", "F3", "New", 1, "1.00"),
    ("29/2/00", "East", "Retail", "C4", "New", 1, "1.00"),
    *((text, "West", "Retail", "C1", "New", 1, "1.00") for text in BAD_DATES),
]

BANK_TRANSACTIONS = [
    (1, "2021-01-01", "deposit", 100),
    (1, "2021-01-31", "deposit", 30),
    (1, "2021-01-31", "deposit", 30),
    (1, "2021-01-31", "withdrawal", 500),
    (1, "2021-01-31", "purchase", -400),
    (1, "2021-02-01", "deposit", 3),
    (1, "2021-02-28", "Deposit", 1000),
    (2, "2020-12-15", "withdrawal", 100),
    (2, "2021-02-10", "purchase", 4),
    (3, "2021-01-31", "deposit", 2147483647),
    (3, "2021-01-31", "withdrawal", -2147483648),
    (3, "2021-06-10", "deposit", 0),
    (4, "2021-01-31", "deposit", 1000),
    (4, "2021-03-01", "purchase", 1002),
    (4, "2021-06-01", "purchase", 10),
    (5, "2021-09-09", "reversal", 5),
    (6, "2021-06-10", "deposit", 7),
]

CUSTOMER_NODES = [
    (1, 41, 1, "2020-01-01", "9999-12-31"),
    (1, 41, 1, "2020-01-01", "9999-12-31"),
    (1, 41, 2, "2021-01-31", "2021-01-31"),
    (1, 42, 1, "2021-01-31", "2021-01-31"),
    (1, 99, 5, "2021-01-31", "2021-01-30"),
    (2, 41, 3, "2020-02-01", "2020-02-29"),
    (2, 41, 3, "2020-03-01", "2020-12-14"),
    (2, 99, 0, "2020-12-16", "9999-12-31"),
    (3, 42, 4, "2020-01-01", "2020-01-10"),
    (3, 43, 4, "2020-01-11", "9999-12-31"),
    (5, 42, 2, "2021-01-01", "9999-12-31"),
    (7, 41, 2, "2020-05-01", "2020-04-01"),
    (8, 41, 1, "2020-01-01", "2020-01-02"),
    (8, 41, 1, "2020-02-01", "2020-02-02"),
    (8, 41, 2, "2020-02-01", "2020-03-05"),
    (8, 41, 2, "2020-03-06", "2020-03-06"),
]

WEB_USERS = [
    (user, cookie, "2020-01-01")
    for user, cookie in [(1, "a"), (2, "a"), (3, "b"), (4, "idle"), (5, "")]
]

WEB_EVENTS = [
    ("v1", "a", 53, 1, 1, "2020-02-12 00:00:00"),
    ("v1", "a", 54, 2, 2, "2020-02-12 00:00:00.000001"),
    ("v1", "a", 53, 2, 2, "2020-02-12 00:01:00"),
    ("v1", "a", 53, 2, 2, "2020-02-12 00:01:00"),
    ("v1", "nobody", 56, 2, 0, "2020-02-12 00:02:00"),
    ("v1", "b", 55, 2, 4, "2020-02-12 00:03:00"),
    ("v1", "b", 54, 2, 70000, "2020-02-12 00:03:00"),
    ("v1", "b", 54, 2, -3, "2020-02-12 00:03:00"),
    ("v1", "b", 999, 3, 5, "2020-02-12 00:04:00"),
    ("V1", "A", 53, 2, 1, "2020-01-31 23:59:59"),
    ("V1", "A", 51, 1, 2, "2020-02-01 00:00:00"),
    ("v2", "b", 57, 4, 1, "2020-03-01 00:00:00"),
    ("v2", "b", 57, 5, 2, "2020-03-08 02:30:00"),
    ("v2", "b", 53, 2, 3, "2020-03-08 03:30:00"),
    ("v2", "b", 51, 9, 4, "2020-03-08 03:31:00"),
    ("v3", "a", 56, 5, 1, "2020-02-17 10:00:00"),
    ("v3", "a", 56, 1, 2, "2020-02-17 10:00:00"),
    ("", "", 53, 4, 1, "2020-05-05 00:00:00"),
    ("v4", "b", 52, 3, 1, "2020-05-01 00:00:00"),
    ("v5", "b", 999, 2, 1, "2020-01-09 23:59:59"),
    ("v5", "b", 53, 0, 1, "2020-01-10 00:00:00"),
    ("v1", "a", 53, 1, 1, "2020-02-12 00:00:00"),
]

BASKET_LINES = [
    *(
        (product, 1, 10, 5, False, f"t{n}", "2021-01-15")
        for n in range(5)
        for product in (201, 202, 205, 208, 999)
    ),
    *(
        (product, 2, 3, 33, True, "wide", "2021-01-31 23:59:59.999999")
        for product in range(201, 214)
    ),
    (203, 1, 7, 15, True, "mixed", "2020-12-31 23:59:59"),
    (203, 1, 7, 15, False, "mixed", "2021-01-01"),
    (203, 1, 7, 15, False, "mixed", "2021-01-01"),
    (204, -1, 9, 120, False, "Mixed", "2021-02-01"),
    (213, -2, 3, 33, False, "refund", "2021-02-01"),
    (101, 50000, 50000, -10, False, "", "2021-03-14 02:30:00"),
    (207, 1, 0, 100, False, "free", "2021-01-02"),
]

LINEITEM = [
    {"l_orderkey": order, "l_extendedprice": price, "l_discount": discount}
    for order, price, discount in [
        (1, 100.0, 0.1),
        (1, 100.0, 0.1),
        (2, -5.0, 2.0),
        (3, float("nan"), 0.0),
        (3, float("-inf"), 0.0),
        (3, 1.0, float("inf")),
        (3, 1.0, None),
        (4, 1.0, 0.0),
        (5, 1.0, 0.0),
        (9, 1.0, 0.0),
    ]
]

TABLES = {
    "lookups": LOOKUPS,
    "restaurant_customers": RESTAURANT_CUSTOMERS,
    "restaurant_lines": RESTAURANT_LINES,
    "pizza_orders": PIZZA_ORDERS,
    "delivery_runs": DELIVERY_RUNS,
    "subscriptions": SUBSCRIPTIONS,
    "weekly_sales": WEEKLY_SALES,
    "bank_transactions": BANK_TRANSACTIONS,
    "customer_nodes": CUSTOMER_NODES,
    "web_users": WEB_USERS,
    "web_events": WEB_EVENTS,
    "basket_lines": BASKET_LINES,
    "nation": [(0, "Here", 0), (1, "There", 0)],
    "customer": [{"c_custkey": 1, "c_nationkey": 0}, {"c_custkey": 2}],
    "orders": [
        {"o_orderkey": order, "o_custkey": customer}
        for order, customer in enumerate([1, 1, 1, 2, None], start=1)
    ],
    "lineitem": LINEITEM,
}


def resample_tables(seed, rows_per_table=120):
    """Return the tables with each fact table's columns resampled independently to combine edge cases.

    Dimension tables and TPC-H tables are unchanged.
    """
    rng = random.Random(seed)

    def resample_columns(rows):
        return list(
            zip(
                *(
                    rng.choices(column, k=rows_per_table)
                    for column in zip(*rows, strict=True)
                ),
                strict=True,
            )
        )

    fact_tables = (
        "pizza_orders",
        "delivery_runs",
        "weekly_sales",
        "bank_transactions",
        "customer_nodes",
        "web_events",
    )
    return TABLES | {
        **{
            name: resample_columns(TABLES[name])
            for name in (*fact_tables, "basket_lines")
        },
        "restaurant_lines": [
            (item, *row[1:])
            for item, row in enumerate(resample_columns(RESTAURANT_LINES))
        ],
        "subscriptions": sorted(set(resample_columns(SUBSCRIPTIONS))),
    }
