SELECT order_item_id, customer_id, order_id, order_date AS first_order_date, product_name
FROM (
    FROM restaurant_lines QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1
) JOIN dishes USING (product_id)
