SELECT calendar_year, platform,
       avg(avg_transaction)::DECIMAL(38,9)::DECIMAL(18,2) AS naive_avg_of_avg_transaction,
       (sum(sales) / nullif(sum(transactions), 0))::DECIMAL(38,9)::DECIMAL(18,2) AS correct_weighted_avg
FROM clean
GROUP BY ALL
