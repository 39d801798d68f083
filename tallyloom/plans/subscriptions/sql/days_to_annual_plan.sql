WITH waits AS (
    SELECT annual.start_date - opening.start_date AS days
    FROM changes AS annual JOIN changes AS opening USING (customer_id)
    WHERE annual.plan_id = 3 AND opening.step = 1
)
SELECT (days // 30 * 30)::INT AS period_start_day, (days // 30 * 30 + 30)::INT AS period_end_day,
       count(*) AS customer_count,
       avg(days)::DECIMAL(38,9)::DECIMAL(18,1) AS avg_days_in_period,
       (SELECT avg(days) FROM waits)::DECIMAL(38,9)::DECIMAL(18,1) AS avg_days_to_annual
FROM waits
GROUP BY 1, 2
