WITH RECURSIVE tree AS (
    SELECT id, parent_id, kind, name, price, [id] AS chain, NULL::BIGINT AS segment_id, NULL::BIGINT AS category_id
    FROM lookups WHERE parent_id IS NULL
    UNION ALL
    SELECT child.id, child.parent_id, child.kind, child.name, child.price, above.chain || [child.id],
           if(above.kind = 'Segment', above.id, above.segment_id),
           if(above.kind = 'Category', above.id, above.category_id)
    FROM lookups AS child JOIN tree AS above ON above.id = child.parent_id
), products AS (
    SELECT tree.id AS prod_id, tree.price AS list_price, chain, category_id, segment_id,
           c.name AS category_name, s.name AS segment_name, tree.name AS style_name,
           concat(style_name, ' ' || segment_name, ' - ' || category_name) AS product_name
    FROM tree LEFT JOIN lookups AS s ON s.id = segment_id LEFT JOIN lookups AS c ON c.id = category_id
    WHERE tree.kind = 'Style' AND tree.price IS NOT NULL
), lines AS (
    SELECT *, qty::BIGINT * price AS gross, gross * (1 - discount * 0.01) AS net FROM basket_lines
), contents AS (
    SELECT DISTINCT txn_id, prod_id, name AS style_name
    FROM basket_lines JOIN lookups ON id = prod_id AND kind = 'Style'
)
