SELECT customer_id, plan_id, ['trial', 'basic monthly', 'pro monthly', 'pro annual', 'churn'][plan_id + 1] AS plan_name,
       start_date AS plan_since,
       min(start_date) OVER (PARTITION BY customer_id) AS first_seen,
       count(*) OVER (PARTITION BY customer_id) AS change_count
FROM subscriptions
WHERE plan_id BETWEEN 0 AND 4
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) = 1
