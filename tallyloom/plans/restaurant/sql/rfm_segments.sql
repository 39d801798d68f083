WITH profiles AS (
    SELECT customer_id, first_name,
           (DATE '2024-12-31' - max(order_date))::INT AS recency_days,
           count(DISTINCT order_id) AS frequency,
           sum(amount)::DECIMAL(24,2) AS monetary
    FROM priced JOIN restaurant_customers USING (customer_id)
    GROUP BY ALL
), quartiles AS (
    SELECT *,
           (ntile(4) OVER (ORDER BY recency_days DESC, customer_id))::INT AS recency_score,
           (ntile(4) OVER (ORDER BY frequency, customer_id))::INT AS frequency_score,
           (ntile(4) OVER (ORDER BY monetary, customer_id))::INT AS monetary_score
    FROM profiles
)
SELECT *, CASE WHEN recency_score > 2 AND frequency_score > 2 AND monetary_score > 2 THEN 'Champion'
               WHEN recency_score < 3 AND frequency_score > 2 THEN 'At Risk'
               WHEN frequency_score < 3 AND monetary_score < 3 THEN 'Low Value'
               ELSE 'Regular' END AS rfm_segment
FROM quartiles
