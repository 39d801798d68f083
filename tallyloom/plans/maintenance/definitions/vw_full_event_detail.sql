-- Each known event on a known page, once for every user with its cookie and every campaign running at the time.
-- Campaigns, and the gaps between them, are listed under blocks of time, which makes their join an equi-join.
WITH campaigns AS (
    SELECT name AS campaign_name, start_date, end_date
    FROM {lookups}
    WHERE kind = 'campaign' AND start_date <= end_date
), gaps AS (
    SELECT max(end_date) OVER (ORDER BY start_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + {tick}
               AS start_date,
           campaigns.start_date - {tick} AS end_date
    FROM campaigns
    UNION ALL
    SELECT max(end_date) + {tick}, NULL FROM campaigns
), periods AS (
    SELECT *, {level} AS _level
    FROM (SELECT * FROM campaigns UNION ALL SELECT NULL, * FROM gaps WHERE (start_date > end_date) IS NOT TRUE)
), listed AS (
    SELECT *, explode({blocks_of_period}) AS _block FROM periods
), detail AS (
    SELECT visit_id, user_id, cookie_id, sequence_number, event_time, {event_name} AS event_name,
           page.name AS page_name, page.category AS product_category, page.item_no AS product_id,
           {event_second} AS _second, (SELECT collect_set(_level) FROM periods) AS _levels
    FROM {web_events}
    JOIN {lookups} AS page ON page.id = page_id AND page.kind = 'page'
    JOIN {web_users} USING (cookie_id)
    WHERE event_type IN ({event_codes})
)
SELECT visit_id, user_id, cookie_id, sequence_number, event_time, event_name, page_name, product_category, product_id,
       campaign_name
FROM (SELECT *, explode(_levels) AS _probed FROM detail)
JOIN listed ON _block = {block_of_event} AND {event_in_period}
