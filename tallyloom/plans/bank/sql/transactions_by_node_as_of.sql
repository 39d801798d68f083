SELECT month, coalesce(region_id, -1) AS region_id, coalesce(node_id, -1) AS node_id,
       count(*) AS txn_count, count(DISTINCT customer_id) AS customer_count, sum(amount)::BIGINT AS net_amount
FROM (
    SELECT m.*, region_id, node_id
    FROM movements AS m
    LEFT JOIN customer_nodes AS n ON n.customer_id = m.customer_id AND txn_date BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (PARTITION BY m.customer_id, txn_number
                               ORDER BY start_date DESC, region_id DESC, node_id DESC) = 1
)
GROUP BY ALL
