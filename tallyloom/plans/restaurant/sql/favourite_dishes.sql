SELECT customer_id, product_id, product_name, sum(quantity)::BIGINT AS total_qty
FROM restaurant_lines JOIN dishes USING (product_id)
GROUP BY customer_id, product_id, product_name
QUALIFY total_qty = max(sum(quantity)) OVER (PARTITION BY customer_id)
