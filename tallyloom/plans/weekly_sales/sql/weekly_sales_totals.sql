SELECT breakdown, label, sub_label,
       sum(transactions)::BIGINT AS total_transactions, sum(sales)::DECIMAL(24,2) AS total_sales
FROM (
    SELECT 'year' AS breakdown, calendar_year::TEXT AS label, 'all' AS sub_label, * FROM clean
    UNION ALL SELECT 'weekday', dayname(week_date), 'all', * FROM clean
    UNION ALL SELECT 'platform', platform, 'all', * FROM clean
    UNION ALL SELECT 'region_month', region, month_number::TEXT, * FROM clean
    UNION ALL SELECT 'retail_group', age_band, demographic, * FROM clean
              WHERE platform = 'Retail' AND age_band != 'unknown' AND demographic != 'unknown'
)
GROUP BY ALL
