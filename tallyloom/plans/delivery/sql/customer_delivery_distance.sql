SELECT customer_id, count(*) AS deliveries, avg(km)::DECIMAL(38,9)::DECIMAL(18,1) AS avg_distance_km
FROM deliveries
WHERE customer_id IS NOT NULL
GROUP BY customer_id
