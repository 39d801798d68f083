SELECT (row_number() OVER (ORDER BY count(*) DESC, page_id))::INT AS purchase_rank,
       page_id, page_name AS product_name, count(*) AS purchase_count
FROM flagged JOIN site_pages USING (page_id)
WHERE product_id IS NOT NULL AND event_type = 2 AND bought
GROUP BY page_id, page_name
QUALIFY purchase_rank <= 3
