WITH january AS (
    SELECT *, if(bool_or(member) OVER (PARTITION BY txn_id), 'Member', 'Non-Member') AS customer_type
    FROM lines WHERE start_txn_time::DATE BETWEEN DATE '2021-01-01' AND DATE '2021-01-31'
)
SELECT report_section, label, segment_name, category_name,
       sum(qty)::BIGINT AS total_qty, sum(gross)::BIGINT AS gross_revenue, sum(net)::DECIMAL(24,2) AS net_revenue,
       sum(gross - net)::DECIMAL(24,2) AS total_discount, count(DISTINCT txn_id) AS transactions,
       (net_revenue / transactions)::DECIMAL(38,9)::DECIMAL(18,2) AS avg_revenue_per_txn
FROM (
    SELECT *, 'High Level' AS report_section, 'all' AS label FROM january
    UNION ALL BY NAME SELECT *, 'Membership' AS report_section, customer_type AS label FROM january
    UNION ALL BY NAME SELECT *, 'Product' AS report_section, prod_id::TEXT AS label
    FROM january JOIN products USING (prod_id)
)
GROUP BY report_section, label, segment_name, category_name
