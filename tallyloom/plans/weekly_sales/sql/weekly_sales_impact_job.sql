SELECT dimension, dimension_value,
       (sum(sales) FILTER (week_date < DATE '2020-06-15'))::DECIMAL(24,2) AS before_sales,
       (sum(sales) FILTER (week_date >= DATE '2020-06-15'))::DECIMAL(24,2) AS after_sales,
       (after_sales - before_sales)::DECIMAL(24,2) AS change_amount,
       (100 * change_amount / nullif(before_sales, 0))::DECIMAL(38,9)::DECIMAL(18,2) AS pct_change
FROM (
    SELECT week_date, sales,
           unnest(['region', 'platform', 'age_band', 'demographic', 'customer_type', 'total']) AS dimension,
           unnest([region, platform, age_band, demographic, customer_type, 'all']) AS dimension_value
    FROM clean
    WHERE week_date - DATE '2020-06-15' BETWEEN -84 AND 83
    UNION ALL SELECT NULL, NULL, 'total', 'all'
)
GROUP BY dimension, dimension_value
