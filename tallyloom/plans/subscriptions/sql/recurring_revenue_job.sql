WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(start_date)), max(start_date), INTERVAL 1 MONTH))::DATE
               AS month
    FROM changes
), rates AS (
    SELECT month,
           CASE arg_max(plan_id, step) FILTER (start_date <= last_day(month))
               WHEN 1 THEN 118.80 WHEN 2 THEN 238.80 WHEN 3 THEN 199.00 ELSE 0 END AS rate,
           lag(rate, 1, 0) OVER (PARTITION BY customer_id ORDER BY month) AS earlier
    FROM months, changes
    GROUP BY month, customer_id
), trials AS (
    SELECT date_trunc('month', a.start_date)::DATE AS month, avg(if(b.plan_id IN (1, 2, 3), 100, 0)) AS pct
    FROM changes AS a LEFT JOIN changes AS b ON b.customer_id = a.customer_id AND b.step = 2
    WHERE a.step = 1 AND a.plan_id = 0
    GROUP BY ALL
)
SELECT month, count(*) FILTER (rate > 0) AS paying_customers, sum(rate)::DECIMAL(24,2) AS recurring_revenue,
       sum(if(earlier = 0, rate, 0))::DECIMAL(24,2) AS new_revenue,
       sum(if(earlier > 0 AND rate > earlier, rate - earlier, 0))::DECIMAL(24,2) AS expansion_revenue,
       sum(if(rate > 0 AND rate < earlier, rate - earlier, 0))::DECIMAL(24,2) AS contraction_revenue,
       sum(if(rate = 0, -earlier, 0))::DECIMAL(24,2) AS churned_revenue,
       (avg(if(rate = 0, 100, 0)) FILTER (earlier > 0))::DECIMAL(38,9)::DECIMAL(18,1) AS churn_pct,
       any_value(pct)::DECIMAL(38,9)::DECIMAL(18,1) AS trial_conversion_pct
FROM rates LEFT JOIN trials USING (month)
GROUP BY month
