SELECT user_id, count(*) AS total_visits, sum(page_views)::BIGINT AS total_page_views,
       sum(cart_adds)::BIGINT AS total_cart_adds, sum(purchase)::BIGINT AS total_purchases,
       sum(impression)::BIGINT AS total_impressions, sum(click)::BIGINT AS total_ad_clicks
FROM visits
GROUP BY user_id
ORDER BY total_cart_adds DESC, user_id
LIMIT 10
