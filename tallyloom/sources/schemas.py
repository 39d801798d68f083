"""Explicit schemas for the source tables. Schema inference is not used.

Queries assume only the NOT NULL and key constraints declared here.
"""

# The raw exports of the seven businesses.
BUSINESS_TABLES = {
    # All small lookup tables. `kind` is store, dish, topping, pizza, region, page, campaign, Category, Segment or Style.
    "lookups": """
        id bigint NOT NULL, kind string NOT NULL, name string, category string, city string,
        parent_id bigint, item_no int, item_list string, price decimal(6,2), cost decimal(6,2),
        start_date timestamp_ntz, end_date timestamp_ntz""",
    # One row per customer; `join_date` is null for customers not in the loyalty program.
    "restaurant_customers": """
        customer_id bigint NOT NULL, first_name string NOT NULL, signup_date date NOT NULL,
        home_city string, join_date date, tier string""",
    # One row per order line, denormalized with the order header columns.
    "restaurant_lines": """
        order_item_id bigint NOT NULL, order_id bigint NOT NULL, customer_id bigint NOT NULL,
        store_id bigint NOT NULL, staff_id bigint, order_date date NOT NULL, order_time string NOT NULL,
        product_id bigint NOT NULL, quantity int NOT NULL""",
    # One row per pizza; `exclusions` and `extras` are comma-separated topping numbers.
    "pizza_orders": """
        order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string,
        order_time timestamp_ntz""",
    # One manually entered row per delivery attempt.
    "delivery_runs": """
        order_id bigint, runner_id bigint, pickup_time string, distance string, duration string,
        cancellation string, rating int, rated_at timestamp_ntz""",
    # One row per plan change.
    "subscriptions": "customer_id bigint NOT NULL, plan_id int NOT NULL, start_date date NOT NULL",
    # One row per outlet, week and customer group; `week_date` is formatted as d/m/yy.
    "weekly_sales": """
        week_date string NOT NULL, region string NOT NULL, platform string NOT NULL, segment string,
        customer_type string NOT NULL, transactions int NOT NULL, sales decimal(14,2) NOT NULL""",
    # One row per account transaction; `txn_type` determines the sign of the amount.
    "bank_transactions": """
        customer_id bigint NOT NULL, txn_date date NOT NULL, txn_type string NOT NULL, txn_amount int NOT NULL""",
    # One row per period in which a bank customer's data was assigned to a storage node.
    "customer_nodes": """
        customer_id bigint NOT NULL, region_id bigint NOT NULL, node_id int NOT NULL,
        start_date date NOT NULL, end_date date NOT NULL""",
    # One row per registered user of the web shop.
    "web_users": "user_id bigint NOT NULL, cookie_id string NOT NULL, start_date timestamp_ntz NOT NULL",
    # One row per clickstream event; `sequence_number` is its position within the visit.
    "web_events": """
        visit_id string NOT NULL, cookie_id string NOT NULL, page_id bigint NOT NULL, event_type int NOT NULL,
        sequence_number int NOT NULL, event_time timestamp_ntz NOT NULL""",
    # One row per product in a transaction; `price` is per unit and `discount` is a percentage.
    "basket_lines": """
        prod_id bigint NOT NULL, qty int NOT NULL, price int NOT NULL, discount int NOT NULL,
        member boolean NOT NULL, txn_id string NOT NULL, start_txn_time timestamp_ntz NOT NULL""",
}

KEYS = {
    "lookups": ["id"],
    "restaurant_customers": ["customer_id"],
    "restaurant_lines": ["order_item_id"],
    "subscriptions": ["customer_id", "plan_id", "start_date"],
    "web_users": ["user_id"],
}

# Wholesale order tables. The first column is the primary key of every table except `lineitem`.
WHOLESALE_TABLES = {
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string,
        l_linestatus string, l_shipdate timestamp_ntz""",
}

SCHEMAS = BUSINESS_TABLES | WHOLESALE_TABLES
