SELECT runner_id, count(*) AS total_assigned, count(*) FILTER (delivered) AS successful,
       (100 * successful / total_assigned)::DECIMAL(38,9)::DECIMAL(18,1) AS success_pct,
       (avg(wait_minutes) FILTER (delivered))::DECIMAL(38,9)::DECIMAL(18,1) AS avg_pickup_minutes,
       (avg(km) FILTER (delivered))::DECIMAL(38,9)::DECIMAL(18,1) AS avg_distance_km,
       max(minutes) FILTER (delivered) - min(minutes) FILTER (delivered) AS duration_range_minutes
FROM timed_runs
WHERE runner_id IS NOT NULL
GROUP BY runner_id
