WITH month_ends AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(start_date)), max(start_date), INTERVAL 1 MONTH)))
               AS as_of
    FROM changes
)
SELECT as_of, plan_id, plan_name, count(*) AS customer_count,
       (100 * count(*) / sum(count(*)) OVER (PARTITION BY as_of))::DECIMAL(38,9)::DECIMAL(18,1) AS pct
FROM month_ends JOIN linked ON start_date <= as_of AND as_of < coalesce(next_start, 'infinity')
GROUP BY as_of, plan_id, plan_name
