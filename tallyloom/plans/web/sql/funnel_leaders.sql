SELECT metric, page_id, product_name, value::DECIMAL(38,9)::DECIMAL(18,2) AS metric_value
FROM (
    SELECT *, unnest(['Most Views', 'Most Cart Adds', 'Most Purchases', 'Abandonment Rate', 'View To Purchase'])
               AS metric,
           unnest([views, cart_adds, purchases,
                   100 * abandoned / nullif(cart_adds, 0), 100 * purchases / nullif(views, 0)]) AS value
    FROM funnel
)
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY metric_value DESC, page_id) = 1
