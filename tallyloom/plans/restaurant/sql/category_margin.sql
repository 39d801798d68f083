SELECT category,
       sum(amount)::DECIMAL(24,2) AS revenue,
       sum(amount - cost::DECIMAL(24,2) * quantity)::DECIMAL(24,2) AS gross_profit,
       (100 * gross_profit / nullif(revenue, 0))::DECIMAL(38,9)::DECIMAL(18,2) AS gross_margin_pct
FROM priced
WHERE cost IS NOT NULL AND category IS NOT NULL
GROUP BY category
