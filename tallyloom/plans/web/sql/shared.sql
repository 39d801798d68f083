WITH site_pages AS (
    SELECT id AS page_id, name AS page_name, category AS product_category, item_no AS product_id
    FROM lookups WHERE kind = 'page'
), campaigns AS (
    SELECT id AS campaign_id, name AS campaign_name, start_date AS starts, end_date AS ends
    FROM lookups WHERE kind = 'campaign'
), flagged AS (
    SELECT *, bool_or(event_type = 3) OVER (PARTITION BY visit_id) AS bought,
           if(event_type > 0, ['Page View', 'Add to Cart', 'Purchase', 'Ad Impression', 'Ad Click'][event_type], NULL)
               AS event_name
    FROM web_events
), funnel AS (
    SELECT page_id, product_id, page_name AS product_name, product_category,
           count(DISTINCT visit_id) FILTER (event_type = 1) AS views,
           count(DISTINCT visit_id) FILTER (event_type = 2) AS cart_adds,
           count(DISTINCT visit_id) FILTER (event_type = 2 AND NOT bought) AS abandoned,
           count(DISTINCT visit_id) FILTER (event_type = 2 AND bought) AS purchases
    FROM flagged JOIN site_pages USING (page_id)
    WHERE product_id IS NOT NULL
    GROUP BY ALL
), visits AS (
    SELECT user_id, visit_id, min(event_time) AS visit_start_time,
           count(*) FILTER (event_type = 1) AS page_views, count(*) FILTER (event_type = 2) AS cart_adds,
           bool_or(event_type = 3)::INT AS purchase,
           count(*) FILTER (event_type = 4) AS impression, count(*) FILTER (event_type = 5) AS click
    FROM web_events JOIN web_users USING (cookie_id)
    GROUP BY ALL
), campaign_visits AS (
    FROM visits LEFT JOIN campaigns ON visit_start_time BETWEEN starts AND ends
)
