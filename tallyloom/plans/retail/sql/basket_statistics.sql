WITH baskets AS (
    SELECT if(bool_or(member), 'Member', 'Non-Member') AS own_type,
           sum(qty) AS qty, sum(gross) AS gross, sum(net) AS net, count(DISTINCT prod_id) AS size
    FROM lines GROUP BY txn_id
)
SELECT coalesce(own_type, 'All') AS customer_type, count(*) AS transactions,
       (100 * count(*) / (SELECT nullif(count(*), 0) FROM baskets))::DECIMAL(38,9)::DECIMAL(18,2) AS txn_pct,
       coalesce(sum(qty), 0)::BIGINT AS total_qty, coalesce(sum(gross), 0)::BIGINT AS gross_revenue,
       coalesce(sum(gross - net), 0)::DECIMAL(24,2) AS total_discount,
       avg(size)::DECIMAL(38,9)::DECIMAL(18,2) AS avg_unique_products,
       avg(gross - net)::DECIMAL(38,9)::DECIMAL(18,2) AS avg_discount,
       avg(net)::DECIMAL(38,9)::DECIMAL(18,2) AS avg_net_revenue,
       quantile_cont(net::DOUBLE, 0.25) AS p25_revenue,
       quantile_cont(net::DOUBLE, 0.5) AS p50_revenue,
       quantile_cont(net::DOUBLE, 0.75) AS p75_revenue
FROM baskets
GROUP BY ROLLUP (own_type)
