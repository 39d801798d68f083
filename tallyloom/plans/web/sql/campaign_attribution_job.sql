WITH purchases AS (
    SELECT visit_id, cookie_id, min(event_time) AS bought_at FROM web_events WHERE event_type = 3 GROUP BY ALL
), clicks AS (
    SELECT cookie_id, event_time,
           coalesce((SELECT min(campaign_id) FROM campaigns WHERE event_time BETWEEN starts AND ends), -1)
               AS campaign_id
    FROM (SELECT DISTINCT * FROM web_events WHERE event_type = 5)
), touches AS (
    SELECT coalesce(campaign_id, -2) AS campaign_id,
           row_number() OVER (purchase ORDER BY event_time) AS place, count(*) OVER purchase AS touch_count
    FROM purchases
    LEFT JOIN clicks
        ON clicks.cookie_id = purchases.cookie_id AND event_time BETWEEN bought_at - INTERVAL 720 HOUR AND bought_at
    WINDOW purchase AS (PARTITION BY visit_id, purchases.cookie_id)
)
SELECT campaign_id,
       CASE campaign_id WHEN -1 THEN 'No Campaign' WHEN -2 THEN 'No Click' ELSE campaign_name END AS campaign_name,
       count(*) FILTER (place = 1) AS first_click, count(*) FILTER (place = touch_count) AS last_click,
       sum(1 / touch_count) AS shared_credit
FROM touches LEFT JOIN campaigns USING (campaign_id)
GROUP BY ALL
