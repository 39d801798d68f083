WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS month, sum(amount)::DECIMAL(24,2) AS revenue
    FROM priced GROUP BY ALL
)
SELECT month, revenue, (100 * (revenue - previous) / nullif(previous, 0))::DECIMAL(38,9)::DECIMAL(18,1)
           AS mom_growth_pct
FROM (SELECT *, lag(revenue) OVER (ORDER BY month) AS previous FROM months)
