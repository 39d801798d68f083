SELECT plan_id, plan_name, count(*) AS customer_count,
       (100 * count(*) / sum(count(*)) OVER ())::DECIMAL(38,9)::DECIMAL(18,1) AS pct
FROM linked
WHERE start_date <= DATE '2020-12-31' AND DATE '2020-12-31' < coalesce(next_start, 'infinity')
GROUP BY plan_id, plan_name
