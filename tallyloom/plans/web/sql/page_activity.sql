WITH counts AS (
    SELECT page_id, page_name, product_category,
           count(*) FILTER (event_type = 1) AS page_views, count(*) FILTER (event_type = 2) AS cart_adds,
           count(*) FILTER (event_type = 3) AS purchase_events,
           count(*) FILTER (event_type = 4) AS impressions, count(*) FILTER (event_type = 5) AS ad_clicks
    FROM web_events JOIN site_pages USING (page_id)
    GROUP BY ALL
)
SELECT *, (row_number() OVER (ORDER BY page_views DESC, page_id))::INT AS view_rank,
       (SELECT sum(page_views) FROM counts WHERE product_category = c.product_category)::BIGINT AS category_views,
       (SELECT sum(cart_adds) FROM counts WHERE product_category = c.product_category)::BIGINT AS category_cart_adds
FROM counts AS c
