SELECT customer_id, count(*) AS pizzas_ordered,
       count(*) FILTER (delivered AND (exclusions != [] OR extras != [])) AS has_changes,
       count(*) FILTER (delivered AND exclusions = [] AND extras = []) AS no_changes,
       count(*) FILTER (delivered AND exclusions != [] AND extras != []) AS both_changes
FROM pizzas
WHERE customer_id IS NOT NULL
GROUP BY customer_id
