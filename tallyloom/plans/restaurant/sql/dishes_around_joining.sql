SELECT order_item_id, customer_id, side, order_date, product_name
FROM (
    SELECT *, if(order_date < join_date, 'before', 'after') AS side
    FROM restaurant_lines JOIN members USING (customer_id)
    QUALIFY rank() OVER (PARTITION BY customer_id, side ORDER BY abs(order_date - join_date)) = 1
) JOIN dishes USING (product_id)
