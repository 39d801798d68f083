WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month FROM restaurant_lines GROUP BY ALL
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_total FROM cohorts GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS month_number,
       count(DISTINCT customer_id) AS active_customers, cohort_total,
       (100 * active_customers / cohort_total)::DECIMAL(38,9)::DECIMAL(18,1) AS retention_pct
FROM restaurant_lines JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month_number, cohort_total
