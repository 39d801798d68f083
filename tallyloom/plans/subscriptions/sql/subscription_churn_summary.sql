SELECT count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT customer_id) FILTER (plan_id = 4) AS churned_customers,
       (100 * churned_customers / nullif(total_customers, 0))::DECIMAL(38,9)::DECIMAL(18,1) AS churn_pct,
       count(*) FILTER (plan_id = 4 AND step = 2) AS churned_after_trial,
       (100 * churned_after_trial / nullif(total_customers, 0))::DECIMAL(38,9)::DECIMAL(18,0)
           AS churned_after_trial_pct,
       count(DISTINCT customer_id) FILTER (plan_id = 3 AND year(start_date) = 2020) AS upgraded_to_annual_2020
FROM changes
