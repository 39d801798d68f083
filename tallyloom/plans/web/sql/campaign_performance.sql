SELECT coalesce(v.campaign_id, -1) AS campaign_id,
       if(v.campaign_id IS NULL, 'No Campaign', v.campaign_name) AS campaign_name,
       count(*) AS total_visits, sum(cart_adds)::BIGINT AS total_cart_adds,
       sum(impression)::BIGINT AS total_impressions, sum(click)::BIGINT AS total_clicks,
       sum(purchase)::BIGINT AS total_purchases,
       count(*) FILTER (cart_adds > 0 AND purchase = 0) AS visits_abandoned,
       (100 * total_clicks / nullif(total_impressions, 0))::DECIMAL(38,9)::DECIMAL(18,2) AS click_through_rate_pct,
       (100 * total_purchases / total_visits)::DECIMAL(38,9)::DECIMAL(18,2) AS purchase_rate_pct,
       (100 * visits_abandoned / nullif(count_if(cart_adds > 0), 0))::DECIMAL(38,9)::DECIMAL(18,2)
           AS abandonment_rate_pct,
       avg(cart_adds)::DECIMAL(38,9)::DECIMAL(18,2) AS avg_cart_adds_per_visit
FROM campaign_visits AS v
GROUP BY v.campaign_id, v.campaign_name
