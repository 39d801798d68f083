SELECT count(*) AS eligible_customers,
       count(*) FILTER (closings[-1] > closings[1] * 1.05) AS grown_customers,
       (100 * grown_customers / nullif(eligible_customers, 0))::DECIMAL(38,9)::DECIMAL(18,2)
           AS pct_customers_grew_over_5
FROM (SELECT list(closing_balance ORDER BY month) AS closings FROM account_months GROUP BY customer_id)
WHERE len(closings) > 1
