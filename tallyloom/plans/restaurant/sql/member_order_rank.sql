SELECT customer_id, order_id, order_date,
       if(join_date <= order_date, 'Y', 'N') AS is_member_order,
       if(is_member_order = 'Y', rank() OVER own_orders, NULL) AS member_order_rank
FROM (SELECT DISTINCT customer_id, order_id, order_date FROM restaurant_lines)
LEFT JOIN members USING (customer_id)
WINDOW own_orders AS (PARTITION BY customer_id, join_date <= order_date ORDER BY order_date)
