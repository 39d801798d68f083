SELECT customer_id, pizza_id, pizza_name, count(*) AS quantity
FROM pizzas JOIN menu USING (pizza_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
