WITH list_texts AS (
    SELECT exclusions AS text FROM pizza_orders
    UNION SELECT extras FROM pizza_orders
    UNION SELECT item_list FROM lookups
), lists AS (
    SELECT text,
           [entry::INT FOR entry IN string_split(replace(coalesce(text, ''), ' ', ''), ',')
                       IF regexp_full_match(entry, '[0-9]{1,9}')] AS numbers
    FROM list_texts
), runs AS (
    SELECT order_id, runner_id, rating, rated_at,
           if(regexp_full_match(pickup_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
              try_cast(pickup_time AS TIMESTAMP), NULL) AS typed_pickup,
           regexp_replace(distance, '[^0-9.]', '', 'g') AS km_text,
           try_cast(km_text AS DECIMAL(24,9)) AS km,
           try_cast(regexp_replace(duration, '[^0-9]', '', 'g') AS INT) AS minutes,
           if(trim(cancellation, ' ') = '' OR cancellation IN ('null', 'NaN'), NULL, cancellation) AS reason,
           reason IS NULL AS delivered
    FROM delivery_runs
), pizzas AS (
    SELECT row_number() OVER (ORDER BY order_id, order_time, customer_id, pizza_id, p.exclusions, p.extras) AS row_id,
           order_id, customer_id, pizza_id, off.numbers AS exclusions, more.numbers AS extras, order_time,
           coalesce(order_id IN (SELECT order_id FROM runs WHERE delivered), false) AS delivered
    FROM pizza_orders AS p
    JOIN lists AS off ON off.text IS NOT DISTINCT FROM p.exclusions
    JOIN lists AS more ON more.text IS NOT DISTINCT FROM p.extras
), order_heads AS (
    SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time, count(*) AS pizza_count
    FROM pizza_orders GROUP BY order_id
), timed_runs AS (
    SELECT *,
           typed_pickup + to_years(if(year(typed_pickup) + 1 = year(order_time), 1, 0)) AS pickup_time,
           (epoch_us(pickup_time) - epoch_us(order_time)) / 60e6 AS wait_minutes
    FROM runs LEFT JOIN order_heads USING (order_id)
), deliveries AS (
    FROM timed_runs WHERE delivered AND pizza_count IS NOT NULL
), menu AS (
    SELECT id AS pizza_id, name AS pizza_name, numbers AS recipe
    FROM lookups JOIN lists ON text IS NOT DISTINCT FROM item_list
    WHERE kind = 'pizza'
), toppings AS (
    SELECT item_no AS topping_no, arg_min(name, id) AS topping_name
    FROM lookups WHERE kind = 'topping' AND name IS NOT NULL AND item_no IS NOT NULL
    GROUP BY item_no
), excluded_toppings AS (
    SELECT row_id, unnest(exclusions) AS topping_no FROM pizzas
), added_toppings AS (
    SELECT row_id, unnest(extras) AS topping_no FROM pizzas
), portions AS (
    FROM (SELECT row_id, unnest(recipe) AS topping_no FROM pizzas JOIN menu USING (pizza_id))
    ANTI JOIN excluded_toppings USING (row_id, topping_no)
    UNION ALL FROM added_toppings
)
