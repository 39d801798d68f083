SELECT calendar_year, month_number,
       (100 * sum(if(platform = 'Retail', sales, 0)) / nullif(sum(sales), 0))::DECIMAL(38,9)::DECIMAL(18,1)
           AS retail_pct,
       (100 * sum(if(platform = 'Online', sales, 0)) / nullif(sum(sales), 0))::DECIMAL(38,9)::DECIMAL(18,1)
           AS online_pct
FROM clean
GROUP BY ALL
