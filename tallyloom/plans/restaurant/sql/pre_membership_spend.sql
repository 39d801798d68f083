SELECT customer_id, sum(quantity)::BIGINT AS total_items, sum(amount)::DECIMAL(24,2) AS total_spent
FROM priced JOIN members USING (customer_id)
WHERE order_date < join_date
GROUP BY customer_id
