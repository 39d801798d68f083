WITH calendar AS (
    SELECT customer_id,
           unnest(generate_series(min(txn_date), (SELECT max(txn_date) FROM movements), INTERVAL 1 DAY))::DATE AS day
    FROM movements GROUP BY customer_id
), balances AS (
    SELECT c.customer_id, day, greatest(sum(sum(amount)) OVER (PARTITION BY c.customer_id ORDER BY day), 0) AS held
    FROM calendar AS c LEFT JOIN movements AS m ON m.customer_id = c.customer_id AND txn_date = day
    GROUP BY c.customer_id, day
), placed AS (
    SELECT b.*, coalesce(n.region_id, -1) AS region_id, coalesce(n.node_id, -1) AS node_id
    FROM balances AS b
    LEFT JOIN customer_nodes AS n ON n.customer_id = b.customer_id AND day BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (PARTITION BY b.customer_id, day
                               ORDER BY start_date DESC, n.region_id DESC, n.node_id DESC) = 1
)
SELECT p.day, p.region_id, p.node_id, count(*) AS customer_count, sum(p.held)::BIGINT AS storage_gb,
       sum(if(eve.region_id != p.region_id OR eve.node_id != p.node_id, p.held, 0))::BIGINT AS moved_in_gb
FROM placed AS p LEFT JOIN placed AS eve ON eve.customer_id = p.customer_id AND eve.day = p.day - 1
GROUP BY ALL
