WITH RECURSIVE uses AS (
    SELECT DISTINCT visit_id, cookie_id FROM web_events
), owners(cookie_id, user_id, hops) USING KEY (cookie_id) AS (
    SELECT cookie_id, min(user_id), 0 FROM web_users GROUP BY cookie_id
    UNION ALL
    SELECT there.cookie_id, min(user_id), min(hops) + 1
    FROM owners JOIN uses AS here USING (cookie_id) JOIN uses AS there ON there.visit_id = here.visit_id
    WHERE there.cookie_id NOT IN (SELECT cookie_id FROM recurring.owners)
    GROUP BY there.cookie_id
)
SELECT cookie_id, user_id, hops, count(visit_id) AS visits FROM owners FULL JOIN uses USING (cookie_id) GROUP BY ALL
