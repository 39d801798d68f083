SELECT date_trunc('month', start_date)::DATE AS month, count(*) AS trial_starts
FROM changes WHERE plan_name = 'trial'
GROUP BY ALL
