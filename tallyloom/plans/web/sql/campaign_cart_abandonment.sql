SELECT if(promoted, 'Campaign Period', 'No Campaign') AS period, sum(cart_adds)::BIGINT AS total_cart_adds,
       count(*) FILTER (cart_adds > 0 AND purchase = 0) AS visits_abandoned,
       (100 * visits_abandoned / nullif(count_if(cart_adds > 0), 0))::DECIMAL(38,9)::DECIMAL(18,2)
           AS abandonment_rate_pct
FROM (SELECT *, EXISTS (FROM campaigns WHERE visit_start_time BETWEEN starts AND ends) AS promoted FROM visits)
GROUP BY promoted
