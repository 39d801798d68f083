SELECT customer_id, string_agg(plan_name || ' on ' || start_date, ' -> ' ORDER BY step) AS journey
FROM changes
GROUP BY customer_id
