WITH placed AS (
    SELECT *, dense_rank() OVER (PARTITION BY visit_id ORDER BY sequence_number, event_time) AS place
    FROM web_events LEFT JOIN site_pages USING (page_id)
), viewed AS (
    SELECT visit_id, min(place) AS since FROM placed WHERE event_type = 1 AND product_id IS NOT NULL GROUP BY visit_id
), added AS (
    SELECT visit_id, min(place) AS since FROM placed JOIN viewed AS last USING (visit_id)
    WHERE place > last.since AND event_type = 2 AND product_id IS NOT NULL GROUP BY visit_id
), checked_out AS (
    SELECT visit_id, min(place) AS since FROM placed JOIN added AS last USING (visit_id)
    WHERE place > last.since AND event_type = 1 AND page_name = 'Checkout' GROUP BY visit_id
), steps(step_number, step_name, visits) AS (
    SELECT 1, 'Visit', count(DISTINCT visit_id) FROM web_events
    UNION ALL SELECT 2, 'Product View', count(*) FROM viewed
    UNION ALL SELECT 3, 'Cart Add', count(*) FROM added
    UNION ALL SELECT 4, 'Checkout', count(*) FROM checked_out
    UNION ALL SELECT 5, 'Purchase', count(DISTINCT visit_id)
              FROM placed JOIN checked_out USING (visit_id) WHERE place > since AND event_type = 3
)
SELECT s.*, earlier.visits - s.visits AS lost_visits,
       (100 * lost_visits / nullif(earlier.visits, 0))::DECIMAL(38,9)::DECIMAL(18,2) AS drop_off_pct
FROM steps AS s LEFT JOIN steps AS earlier ON earlier.step_number = s.step_number - 1
