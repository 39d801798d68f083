WITH adds AS (
    FROM flagged JOIN site_pages USING (page_id) JOIN web_users USING (cookie_id)
    WHERE event_type = 2 AND product_id IS NOT NULL
)
SELECT *, (SELECT min(event_time) FROM adds
           WHERE bought AND user_id = a.user_id AND page_id = a.page_id AND event_time > last_abandoned_at)
              AS recovered_at
FROM (
    SELECT user_id, page_id, page_name AS product_name, count(DISTINCT visit_id) AS abandoned_visits,
           max(event_time) AS last_abandoned_at
    FROM adds WHERE NOT bought GROUP BY ALL
) AS a
