WITH days AS (
    SELECT store_id, order_date, count(DISTINCT order_id) AS orders_that_day FROM restaurant_lines GROUP BY ALL
)
SELECT days.*, sum(recent.orders_that_day)::BIGINT AS rolling_30day_orders
FROM days JOIN days AS recent
  ON recent.store_id = days.store_id AND recent.order_date BETWEEN days.order_date - 29 AND days.order_date
GROUP BY ALL
