SELECT customer_id, start_date,
       lead(start_date - 1, 1, DATE '9999-12-31') OVER (PARTITION BY customer_id ORDER BY start_date) AS end_date,
       region_id, node_id
FROM (
    FROM customer_nodes
    QUALIFY row_number() OVER (PARTITION BY customer_id, start_date ORDER BY region_id DESC, node_id DESC) = 1
)
