SELECT region_id, region_name, count(DISTINCT node_id) AS node_count, count(DISTINCT customer_id) AS customer_count,
       avg(days)::DECIMAL(38,9)::DECIMAL(18,2) AS avg_reallocation_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.8) AS p80_days,
       quantile_cont(days, 0.95) AS p95_days
FROM (
    SELECT *, (nullif(end_date, DATE '9999-12-31') - start_date)::DOUBLE AS days
    FROM (
        FROM customer_nodes JOIN regions USING (region_id)
        UNION ALL BY NAME
        SELECT * REPLACE (-1 AS region_id) FROM (SELECT 'all' AS region_name) LEFT JOIN customer_nodes ON true
    )
)
GROUP BY ALL
