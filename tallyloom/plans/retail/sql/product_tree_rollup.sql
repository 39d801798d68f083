WITH totals AS (
    SELECT id, sum(qty) AS qty, sum(gross) AS gross, sum(net) AS net
    FROM (SELECT unnest(chain) AS id, qty, gross, net FROM lines JOIN products USING (prod_id))
    GROUP BY id
)
SELECT tree.id, parent_id, kind, name, (len(chain) - 1)::INT AS depth, own.qty::BIGINT AS total_qty,
       own.net::DECIMAL(24,2) AS net_revenue, (own.gross - own.net)::DECIMAL(24,2) AS total_discount,
       (100 * own.net / nullif(if(parent_id IS NULL, (SELECT sum(net) FROM lines), above.net), 0))
           ::DECIMAL(38,9)::DECIMAL(18,2) AS pct_of_parent_revenue
FROM tree JOIN totals AS own ON own.id = tree.id LEFT JOIN totals AS above ON above.id = parent_id
