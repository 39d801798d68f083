WITH changes AS (
    SELECT row_id, verb, ' - ' || verb || ' ' || string_agg(topping_name, ', ' ORDER BY topping_name) AS section
    FROM (SELECT *, 'Exclude' AS verb FROM excluded_toppings UNION ALL SELECT *, 'Extra' FROM added_toppings)
    JOIN toppings USING (topping_no)
    GROUP BY row_id, verb
)
SELECT order_id, concat(pizza_name, string_agg(section, '' ORDER BY verb)) AS order_item_label
FROM pizzas JOIN menu USING (pizza_id) LEFT JOIN changes USING (row_id)
WHERE pizza_name IS NOT NULL
GROUP BY row_id, order_id, pizza_name
