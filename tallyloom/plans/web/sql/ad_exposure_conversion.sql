SELECT if(impression > 0, if(click > 0, 'Impression + Click', 'Impression, No Click'), 'No Impression') AS user_group,
       count(*) AS visits, sum(purchase)::BIGINT AS purchases,
       (100 * avg(purchase))::DECIMAL(38,9)::DECIMAL(18,2) AS purchase_rate_pct,
       avg(cart_adds)::DECIMAL(38,9)::DECIMAL(18,2) AS avg_cart_adds,
       avg(page_views)::DECIMAL(38,9)::DECIMAL(18,2) AS avg_page_views
FROM visits
GROUP BY ALL
