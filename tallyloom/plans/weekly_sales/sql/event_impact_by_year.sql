SELECT calendar_year, window_days,
       (sum(sales) FILTER (days < 0))::DECIMAL(24,2) AS before_sales,
       (sum(sales) FILTER (days >= 0))::DECIMAL(24,2) AS after_sales,
       (after_sales - before_sales)::DECIMAL(24,2) AS change_amount,
       (100 * change_amount / nullif(before_sales, 0))::DECIMAL(38,9)::DECIMAL(18,2) AS pct_change
FROM (SELECT *, week_date - make_date(calendar_year, 6, 15) AS days, unnest([28, 84]) AS window_days FROM clean)
WHERE days BETWEEN -window_days AND window_days - 1
GROUP BY calendar_year, window_days
