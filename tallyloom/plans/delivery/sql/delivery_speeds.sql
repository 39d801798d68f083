SELECT runner_id, order_id, try_cast(km_text AS DECIMAL(18,3)) AS distance_km, minutes AS duration_minutes,
       (60 * km / nullif(minutes, 0))::DECIMAL(38,9)::DECIMAL(18,1) AS speed_kmh
FROM runs WHERE delivered
