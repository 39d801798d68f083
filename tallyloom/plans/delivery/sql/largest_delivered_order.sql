SELECT order_id, count(*) AS pizza_count FROM pizzas WHERE delivered
GROUP BY order_id
ORDER BY pizza_count DESC, order_id
LIMIT 1
