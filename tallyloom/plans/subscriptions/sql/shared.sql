WITH changes AS (
    SELECT *,
           ['trial', 'basic monthly', 'pro monthly', 'pro annual', 'churn'][plan_id + 1] AS plan_name,
           row_number() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS step
    FROM subscriptions
    WHERE plan_id BETWEEN 0 AND 4
), linked AS (
    SELECT c.*, earlier.plan_id AS previous_plan, earlier.plan_name AS previous_name, later.start_date AS next_start
    FROM changes AS c
    LEFT JOIN changes AS earlier ON earlier.customer_id = c.customer_id AND earlier.step = c.step - 1
    LEFT JOIN changes AS later ON later.customer_id = c.customer_id AND later.step = c.step + 1
)
