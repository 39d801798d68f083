SELECT visit_id, user_id, cookie_id, sequence_number, event_time, event_name,
       page_name, product_category, product_id, campaign_name
FROM flagged JOIN web_users USING (cookie_id) JOIN site_pages USING (page_id)
LEFT JOIN campaigns ON event_time BETWEEN starts AND ends
WHERE event_name IS NOT NULL
