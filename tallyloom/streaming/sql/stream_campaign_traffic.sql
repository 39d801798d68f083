SELECT date_trunc('hour', event_time) AS hour_start, coalesce(id, -1) AS campaign_id, count(*) AS event_count,
       count(*) FILTER (event_type = 1) AS page_views, count(*) FILTER (event_type = 2) AS cart_adds,
       count(*) FILTER (event_type = 3) AS purchase_events,
       count(*) FILTER (event_type = 4) AS impressions, count(*) FILTER (event_type = 5) AS ad_clicks
FROM web_events LEFT JOIN (FROM lookups WHERE kind = 'campaign') ON event_time BETWEEN start_date AND end_date
GROUP BY ALL
