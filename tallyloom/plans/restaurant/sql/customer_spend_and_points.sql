SELECT customer_id, first_name,
       count(DISTINCT order_date) AS days_visited,
       coalesce(sum(amount), 0)::DECIMAL(24,2) AS total_spent,
       coalesce(sum(amount * if(category = 'Sushi', 20, 10)), 0)::DECIMAL(24,2) AS total_points
FROM restaurant_lines
LEFT JOIN (SELECT order_item_id, amount, category FROM priced) USING (order_item_id)
LEFT JOIN restaurant_customers USING (customer_id)
GROUP BY customer_id, first_name
