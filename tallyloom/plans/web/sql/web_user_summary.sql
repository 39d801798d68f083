WITH in_use AS (
    FROM web_users WHERE cookie_id IN (SELECT cookie_id FROM web_events)
)
SELECT (SELECT count(*) FROM web_users) AS total_users, count(*) AS active_users,
       (SELECT count(DISTINCT cookie_id) FROM in_use) AS active_cookies,
       avg(cookies)::DECIMAL(18,2) AS cookies_per_active_user
FROM (SELECT count(DISTINCT cookie_id) AS cookies FROM in_use GROUP BY user_id)
