SELECT count(*) FILTER (no_store) AS without_store,
       count(*) FILTER (no_dish) AS without_priced_dish,
       count(*) FILTER (no_store OR no_dish) AS left_out
FROM (
    SELECT store_id NOT IN (SELECT store_id FROM stores) AS no_store,
           order_item_id NOT IN (SELECT order_item_id FROM priced) AS no_dish
    FROM restaurant_lines
)
