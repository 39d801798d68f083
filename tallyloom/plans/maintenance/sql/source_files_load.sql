WITH verdicts(table_name, rows_read, rows_rejected) AS (
    SELECT 'lookups', count(*), 0 FROM lookups
    UNION ALL SELECT 'pizza_orders', count(*), 0 FROM pizza_orders
    UNION ALL SELECT 'delivery_runs', count(*), 0 FROM delivery_runs
    UNION ALL SELECT 'weekly_sales', count(*), 0 FROM weekly_sales
    UNION ALL SELECT 'web_users', count(*), 0 FROM web_users
    UNION ALL SELECT 'restaurant_customers', count(*), count(*) FILTER (tier NOT IN ('Silver', 'Gold', 'Platinum'))
    FROM restaurant_customers
    UNION ALL SELECT 'restaurant_lines', count(*), count(*) FILTER (
        quantity < 1 OR customer_id NOT IN (SELECT customer_id FROM restaurant_customers)
        OR store_id NOT IN (SELECT id FROM lookups WHERE kind = 'store')
        OR product_id NOT IN (SELECT id FROM lookups WHERE kind = 'dish'))
    FROM restaurant_lines
    UNION ALL SELECT 'subscriptions', count(*), count(*) FILTER (plan_id NOT BETWEEN 0 AND 4) FROM subscriptions
    UNION ALL SELECT 'bank_transactions', count(*), count(*) FILTER (
        txn_amount < 1 OR txn_type NOT IN ('deposit', 'withdrawal', 'purchase'))
    FROM bank_transactions
    UNION ALL SELECT 'customer_nodes', count(*), count(*) FILTER (
        node_id NOT BETWEEN 1 AND 5 OR end_date < start_date
        OR region_id NOT IN (SELECT id FROM lookups WHERE kind = 'region'))
    FROM customer_nodes
    UNION ALL SELECT 'web_events', count(*), count(*) FILTER (
        sequence_number < 1 OR event_type NOT BETWEEN 1 AND 5
        OR page_id NOT IN (SELECT id FROM lookups WHERE kind = 'page'))
    FROM web_events
    UNION ALL SELECT 'basket_lines', count(*), count(*) FILTER (
        qty < 1 OR price < 1 OR discount NOT BETWEEN 0 AND 100
        OR prod_id NOT IN (SELECT id FROM lookups WHERE kind = 'Style'))
    FROM basket_lines
)
SELECT table_name, rows_read, rows_read - rows_rejected AS rows_loaded, rows_rejected FROM verdicts
