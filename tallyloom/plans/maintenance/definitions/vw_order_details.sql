-- Each order line of a known store and a priced dish, with its total and whether a member placed it.
SELECT line.order_item_id, line.customer_id, line.order_id, line.order_date,
       store.name AS store_name, dish.name AS product_name, dish.category, line.quantity, dish.price,
       CAST(dish.price * line.quantity AS decimal(24,2)) AS line_total,
       IF(customer.join_date <= line.order_date, 'Y', 'N') AS member_at_time_of_order
FROM {restaurant_lines} AS line
JOIN {lookups} AS dish ON dish.id = line.product_id AND dish.kind = 'dish' AND dish.price IS NOT NULL
JOIN {lookups} AS store ON store.id = line.store_id AND store.kind = 'store'
LEFT JOIN {restaurant_customers} AS customer
    ON customer.customer_id = line.customer_id AND customer.join_date IS NOT NULL
