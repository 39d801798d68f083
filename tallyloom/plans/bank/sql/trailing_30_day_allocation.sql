WITH months AS (
    SELECT (unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) + INTERVAL 1 MONTH)::DATE AS month
    FROM movements
), days AS (
    SELECT month, month - unnest(range(1, 31))::INT AS day FROM months
), accounts AS (
    SELECT days.month, sum(amount) AS balance_days
    FROM days JOIN movements ON txn_date <= day
    GROUP BY days.month, customer_id
)
SELECT month, count(*) FILTER (balance_days > 0) AS customers_allocated,
       (sum(greatest(balance_days, 0)) / 30)::DECIMAL(38,9)::DECIMAL(24,2) AS total_data_required_gb
FROM accounts
GROUP BY month
