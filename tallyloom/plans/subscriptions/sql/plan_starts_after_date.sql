SELECT plan_id, plan_name, count(*) AS event_count
FROM changes WHERE year(start_date) > 2020
GROUP BY ALL
