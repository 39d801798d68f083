SELECT user_id, visit_id, visit_start_time, page_views, cart_adds, purchase, campaign_name, impression, click,
       (SELECT string_agg(page_name, ', ' ORDER BY sequence_number, page_id)
        FROM web_events JOIN site_pages USING (page_id)
        WHERE visit_id = v.visit_id AND event_type = 2 AND product_id IS NOT NULL) AS cart_products
FROM campaign_visits AS v
