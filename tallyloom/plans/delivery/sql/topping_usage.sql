SELECT topping_no, topping_name,
       (SELECT count(*) FROM added_toppings WHERE topping_no = t.topping_no) AS times_added,
       (SELECT count(*) FROM excluded_toppings WHERE topping_no = t.topping_no) AS times_excluded,
       (SELECT count(*) FROM portions JOIN pizzas USING (row_id)
        WHERE delivered AND topping_no = t.topping_no) AS total_quantity
FROM toppings AS t
