WITH loads(load_number, cutoff) AS (
    VALUES (0, TIMESTAMP '2020-03-01'), (1, TIMESTAMP '2020-05-01'), (2, TIMESTAMP 'infinity')
), arrived AS (
    SELECT *, bool_or(event_type = 3) OVER (PARTITION BY load_number, visit_id) AS bought
    FROM web_events JOIN loads ON event_time < cutoff
)
SELECT load_number, page_id, item_no AS product_id, name AS product_name, category AS product_category,
       count(DISTINCT visit_id) FILTER (event_type = 1) AS views,
       count(DISTINCT visit_id) FILTER (event_type = 2) AS cart_adds,
       count(DISTINCT visit_id) FILTER (event_type = 2 AND NOT bought) AS abandoned,
       count(DISTINCT visit_id) FILTER (event_type = 2 AND bought) AS purchases
FROM arrived JOIN lookups ON id = page_id
WHERE kind = 'page' AND item_no IS NOT NULL
GROUP BY ALL
