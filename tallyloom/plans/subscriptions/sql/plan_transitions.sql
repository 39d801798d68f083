SELECT date_trunc('month', start_date)::DATE AS month, coalesce(previous_name, 'none') AS from_plan,
       plan_name AS to_plan, count(*) AS change_count
FROM linked
GROUP BY ALL
