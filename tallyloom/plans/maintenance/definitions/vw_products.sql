-- Each priced Style with its nearest Segment and Category. Walking down from the tops never enters a cycle.
WITH RECURSIVE placed MAX RECURSION LEVEL 1000000 AS (
    SELECT id, kind, name, price,
           IF(kind = 'Segment', name, NULL) AS segment_name, IF(kind = 'Category', name, NULL) AS category_name
    FROM {lookups}
    WHERE parent_id IS NULL
    UNION ALL
    SELECT child.id, child.kind, child.name, child.price,
           IF(child.kind = 'Segment', child.name, parent.segment_name),
           IF(child.kind = 'Category', child.name, parent.category_name)
    FROM placed AS parent
    JOIN {lookups} AS child ON child.parent_id = parent.id
)
SELECT id AS prod_id, concat_ws('', name, ' ' || segment_name, ' - ' || category_name) AS product_name,
       category_name, segment_name, name AS style_name
FROM placed
WHERE kind = 'Style' AND price IS NOT NULL
