WITH compared AS (
    SELECT *, end_date < start_date AS reversed,
           max(end_date) OVER (PARTITION BY customer_id, end_date < start_date ORDER BY start_date, end_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM customer_nodes
)
SELECT customer_id, count(*) AS periods,
       count(*) FILTER (end_date = DATE '9999-12-31') AS current_periods,
       count(*) FILTER (reversed) AS reversed_periods,
       count(*) FILTER (NOT reversed AND start_date <= covered_until) AS overlap_count,
       count(*) FILTER (NOT reversed AND start_date > covered_until + 1) AS gap_count
FROM compared
GROUP BY customer_id
HAVING current_periods != 1 OR greatest(reversed_periods, overlap_count, gap_count) > 0
