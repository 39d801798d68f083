SELECT DISTINCT pizza_id, pizza_name, topping_no, topping_name
FROM (
    SELECT pizza_id, pizza_name, unnest(recipe) AS topping_no FROM menu
    UNION ALL
    SELECT (SELECT max(id) + 1 FROM lookups), 'Supreme', topping_no
    FROM toppings WHERE topping_no BETWEEN 0 AND 999999999
) JOIN toppings USING (topping_no)
