SELECT plan_id, plan_name, count(*) AS customer_count,
       (100 * count(*) / (SELECT count(*) FROM changes WHERE step = 1))::DECIMAL(38,9)::DECIMAL(18,1) AS pct
FROM changes
WHERE step = 2
GROUP BY plan_id, plan_name
