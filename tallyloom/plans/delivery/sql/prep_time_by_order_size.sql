SELECT pizza_count, count(*) AS deliveries, avg(wait_minutes)::DECIMAL(38,9)::DECIMAL(18,1) AS avg_prep_minutes
FROM deliveries
GROUP BY pizza_count
