SELECT if(label IS NULL, 'total', 'category') AS scope, coalesce(label, 'all') AS product_category,
       coalesce(sum(views), 0)::BIGINT AS views, coalesce(sum(cart_adds), 0)::BIGINT AS cart_adds,
       coalesce(sum(abandoned), 0)::BIGINT AS abandoned, coalesce(sum(purchases), 0)::BIGINT AS purchases,
       avg(100 * cart_adds / nullif(views, 0))::DECIMAL(38,9)::DECIMAL(18,2) AS avg_view_to_cart_pct,
       avg(100 * purchases / nullif(cart_adds, 0))::DECIMAL(38,9)::DECIMAL(18,2) AS avg_cart_to_purchase_pct
FROM (SELECT *, coalesce(product_category, 'unknown') AS label FROM funnel)
GROUP BY ROLLUP (label)
