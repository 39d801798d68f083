SELECT grain, bucket, count(*) AS pizza_count, count(DISTINCT order_id) AS order_count
FROM (
    SELECT order_id,
           unnest(['hour', 'weekday', 'week', 'month', 'total']) AS grain,
           unnest([strftime(order_time, '%H'), dayname(order_time),
                   strftime(date_trunc('week', order_time), '%Y-%m-%d'), strftime(order_time, '%Y-%m'),
                   'all']) AS bucket
    FROM pizza_orders WHERE order_time IS NOT NULL
)
GROUP BY ALL
