WITH stays AS (
    FROM web_events
    QUALIFY page_id IS DISTINCT FROM
        lag(page_id) OVER (PARTITION BY visit_id ORDER BY sequence_number, event_time, page_id)
), paths AS (
    SELECT visit_id,
           [-1] || list(page_id ORDER BY sequence_number, event_time, page_id) || [-1] AS route,
           [NULL] || list(epoch_us(event_time) ORDER BY sequence_number, event_time, page_id) || [NULL] AS times
    FROM stays
    GROUP BY visit_id
), steps AS (
    SELECT visit_id, unnest(route[:-2]) AS from_page_id, unnest(route[2:]) AS to_page_id,
           unnest(times[2:]) - unnest(times[:-2]) AS microseconds
    FROM paths
)
SELECT from_page_id, to_page_id, count(*) AS moves, count(DISTINCT visit_id) AS visits,
       (100 * count(*) / sum(count(*)) OVER (PARTITION BY from_page_id))::DECIMAL(38,9)::DECIMAL(18,2) AS share_pct,
       (avg(microseconds) / 1000000)::DECIMAL(38,9)::DECIMAL(18,1) AS avg_seconds
FROM steps
GROUP BY from_page_id, to_page_id
