SELECT visit_id, min(event_time) AS visit_start_time, max(event_time) AS visit_end_time, count(*) AS event_count,
       count(*) FILTER (event_type = 1) AS page_views, count(*) FILTER (event_type = 2) AS cart_adds,
       if(bool_or(event_type = 3), 'purchased', if(cart_adds > 0, 'abandoned', 'browsed')) AS outcome
FROM (SELECT DISTINCT * FROM web_events)
GROUP BY visit_id
