WITH sold AS (
    SELECT products.*, sum(qty)::BIGINT AS total_qty, sum(gross)::BIGINT AS gross_revenue
    FROM products JOIN lines USING (prod_id) GROUP BY ALL
)
SELECT scope, prod_id, group_name, style_name, total_qty, gross_revenue
FROM (
    (SELECT *, 'overall' AS scope, 'all' AS group_name FROM sold ORDER BY gross_revenue DESC, prod_id LIMIT 3)
    UNION ALL SELECT *, 'segment', segment_name FROM sold AS s
              WHERE total_qty = (SELECT max(total_qty) FROM sold WHERE segment_id = s.segment_id)
    UNION ALL SELECT *, 'category', category_name FROM sold AS s
              WHERE total_qty = (SELECT max(total_qty) FROM sold WHERE category_id = s.category_id)
)
