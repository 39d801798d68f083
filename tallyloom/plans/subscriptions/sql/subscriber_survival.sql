WITH starts AS (
    FROM changes WHERE plan_id > 0
    QUALIFY plan_id < 4 AND lag(plan_id, 1, 4) OVER (PARTITION BY customer_id ORDER BY step) = 4
), endings AS (
    SELECT *, (SELECT min(start_date) FROM changes WHERE customer_id = s.customer_id AND step > s.step AND plan_id = 4)
               AS ended
    FROM starts AS s
), spells AS (
    SELECT plan_id, ended, (coalesce(ended, (SELECT max(start_date) FROM changes)) - start_date)::INT AS days
    FROM endings
), lengths AS (
    SELECT plan_id, days, (SELECT count(*) FROM spells WHERE plan_id = s.plan_id AND days >= s.days) AS at_risk,
           count(ended) AS churned, count(*) - count(ended) AS still_running
    FROM spells AS s
    GROUP BY plan_id, days
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY plan_id ORDER BY days) AS survival FROM lengths
