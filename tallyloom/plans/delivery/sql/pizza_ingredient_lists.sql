WITH entries AS (
    SELECT row_id, topping_no, topping_name, if(count(*) = 1, '', count(*) || 'x') || topping_name AS entry
    FROM portions JOIN toppings USING (topping_no)
    GROUP BY row_id, topping_no, topping_name
)
SELECT order_id, pizza_name || ': ' || string_agg(entry, ', ' ORDER BY topping_name, topping_no) AS ingredient_list
FROM pizzas JOIN menu USING (pizza_id) JOIN entries USING (row_id)
WHERE pizza_name IS NOT NULL
GROUP BY row_id, order_id, pizza_name
