SELECT order_id, pizza_id, runner_id, order_time, pickup_time,
       (epoch_us(pickup_time) - epoch_us(order_time)) // 1000000 AS wait_seconds
FROM pizza_orders JOIN (
    SELECT order_id, runner_id, try_cast(pickup_time AS TIMESTAMP) AS pickup_time
    FROM delivery_runs
    WHERE regexp_full_match(delivery_runs.pickup_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
      AND (cancellation IS NULL OR trim(cancellation, ' ') = '' OR cancellation IN ('null', 'NaN'))
) USING (order_id)
WHERE pickup_time BETWEEN order_time AND order_time + INTERVAL 6 HOUR
