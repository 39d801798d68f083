SELECT first_day - ((isodow(first_day) + 2) % 7)::INT AS week_start, count(*) AS runners_started
FROM (
    SELECT min(pickup_time)::DATE AS first_day
    FROM timed_runs WHERE runner_id IS NOT NULL AND pickup_time IS NOT NULL AND order_time IS NOT NULL
    GROUP BY runner_id
)
GROUP BY ALL
