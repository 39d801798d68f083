SELECT row_id, order_id, customer_id, pizza_id,
       nullif(exclusions, []) AS exclusions, nullif(extras, []) AS extras, order_time
FROM pizzas
