SELECT store_id, store_name, city,
       count(DISTINCT order_id) AS total_orders,
       sum(amount)::DECIMAL(24,2) AS total_revenue,
       (total_revenue / total_orders)::DECIMAL(38,9)::DECIMAL(18,2) AS avg_order_value
FROM priced JOIN stores USING (store_id)
GROUP BY store_id, store_name, city
