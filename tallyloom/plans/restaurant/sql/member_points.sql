SELECT customer_id,
       sum(amount * if(order_date <= join_date + 6 OR category = 'Sushi', 20, 10))::DECIMAL(24,2) AS total_points
FROM priced JOIN members USING (customer_id)
WHERE order_date BETWEEN join_date AND DATE '2023-06-30'
GROUP BY customer_id
