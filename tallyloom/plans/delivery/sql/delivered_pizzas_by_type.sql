SELECT pizza_id, pizza_name, count(*) AS delivered_count
FROM pizzas JOIN menu USING (pizza_id)
WHERE delivered
GROUP BY ALL
