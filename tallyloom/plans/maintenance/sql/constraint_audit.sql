SELECT 'order_filled' AS rule_name, count(*) AS violations FROM pizza_orders
WHERE order_id IS NULL OR customer_id IS NULL OR pizza_id IS NULL OR order_time IS NULL
UNION ALL SELECT 'pizza_known', count(pizza_id) FROM pizza_orders ANTI JOIN lookups ON id = pizza_id AND kind = 'pizza'
UNION ALL SELECT 'run_unique', count(order_id)
          FROM (FROM delivery_runs QUALIFY count(*) OVER (PARTITION BY order_id) > 1)
UNION ALL SELECT 'run_order_known', count(order_id) FROM delivery_runs ANTI JOIN pizza_orders USING (order_id)
UNION ALL SELECT 'rating_range', count(*) FROM delivery_runs WHERE rating < 1 OR rating > 5
UNION ALL SELECT 'cookie_unique', count(cookie_id)
          FROM (FROM web_users QUALIFY count(*) OVER (PARTITION BY cookie_id) > 1)
UNION ALL SELECT 'cookie_known', count(cookie_id) FROM web_events ANTI JOIN web_users USING (cookie_id)
UNION ALL SELECT 'sequence_unique', count(*)
          FROM (FROM web_events QUALIFY count(*) OVER (PARTITION BY visit_id, sequence_number) > 1)
UNION ALL SELECT 'parent_known', count(*) FROM lookups WHERE parent_id NOT IN (SELECT id FROM lookups)
UNION ALL SELECT 'campaigns_apart', count(DISTINCT a.id)
          FROM lookups AS a JOIN lookups AS b USING (kind)
          WHERE kind = 'campaign' AND a.id != b.id AND a.start_date <= a.end_date AND b.start_date <= b.end_date
            AND a.start_date <= b.end_date AND b.start_date <= a.end_date
