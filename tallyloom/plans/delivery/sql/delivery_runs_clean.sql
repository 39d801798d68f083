SELECT order_id, runner_id, pickup_time, try_cast(km_text AS DECIMAL(18,3)) AS distance_km,
       minutes AS duration_minutes, reason AS cancellation
FROM timed_runs
