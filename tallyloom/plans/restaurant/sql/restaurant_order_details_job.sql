SELECT order_item_id, customer_id, order_id, order_date, store_name, product_name, category, quantity, price,
       amount::DECIMAL(24,2) AS line_total,
       if(join_date <= order_date, 'Y', 'N') AS member_at_time_of_order
FROM priced JOIN stores USING (store_id) LEFT JOIN members USING (customer_id)
