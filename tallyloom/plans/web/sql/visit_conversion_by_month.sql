SELECT coalesce(month, 'all') AS period, count(*) AS unique_visits, count(*) FILTER (bought) AS purchase_visits,
       count(*) FILTER (saw_checkout AND NOT bought) AS checkout_no_purchase_visits,
       (100 * purchase_visits / nullif(unique_visits, 0))::DECIMAL(38,9)::DECIMAL(18,2) AS pct_visits_with_purchase,
       (100 * checkout_no_purchase_visits / nullif(unique_visits, 0))::DECIMAL(38,9)::DECIMAL(18,2)
           AS pct_checkout_no_purchase
FROM (
    SELECT strftime(min(event_time), '%Y-%m') AS month, bought,
           bool_or(event_type = 1 AND page_name = 'Checkout') AS saw_checkout
    FROM flagged LEFT JOIN site_pages USING (page_id)
    GROUP BY visit_id, bought
)
GROUP BY ROLLUP (month)
