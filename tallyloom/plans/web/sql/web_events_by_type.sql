SELECT event_type, event_name, count(*) AS event_count FROM flagged WHERE event_name IS NOT NULL GROUP BY ALL
