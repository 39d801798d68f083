SELECT count(*) AS downgrades, count(DISTINCT customer_id) AS customers
FROM linked
WHERE previous_name = 'pro monthly' AND plan_name = 'basic monthly' AND year(start_date) = 2020
