SELECT calendar_year, demographic, sum(sales)::DECIMAL(24,2) AS total_sales,
       (100 * total_sales / nullif(year_sales, 0))::DECIMAL(38,9)::DECIMAL(18,1) AS pct_of_sales
FROM clean JOIN (SELECT calendar_year, sum(sales) AS year_sales FROM clean GROUP BY ALL) USING (calendar_year)
GROUP BY calendar_year, demographic, year_sales
