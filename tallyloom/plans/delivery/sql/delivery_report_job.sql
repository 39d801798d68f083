SELECT customer_id, order_id, runner_id, if(rating BETWEEN 1 AND 5, rating, NULL) AS rating, order_time, pickup_time,
       wait_minutes::DECIMAL(38,9)::DECIMAL(18,1) AS order_to_pickup_minutes,
       minutes AS delivery_duration_minutes,
       (60 * km / nullif(minutes, 0))::DECIMAL(38,9)::DECIMAL(18,1) AS avg_speed_kmh,
       pizza_count AS total_pizzas
FROM deliveries
