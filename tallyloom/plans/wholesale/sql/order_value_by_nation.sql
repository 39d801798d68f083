SELECT n_nationkey, n_name, count(DISTINCT l_orderkey) AS total_orders,
       sum(l_extendedprice * (1 - l_discount)) AS total_revenue, total_revenue / total_orders AS avg_order_value
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
JOIN nation ON n_nationkey = c_nationkey
WHERE isfinite(l_extendedprice) AND isfinite(l_discount)
GROUP BY n_nationkey, n_name
