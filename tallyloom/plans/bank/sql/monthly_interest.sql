SELECT month, total::BIGINT AS total_positive_balance,
       (total * 0.06 / 365)::DECIMAL(38,9)::DECIMAL(24,2) AS interest_earned_simple,
       (sum(total) OVER (ORDER BY month) * 0.06 / 365)::DECIMAL(38,9)::DECIMAL(24,2) AS cumulative_interest,
       total * (pow(1.06, 1 / 365) - 1) AS compound_interest_earned
FROM (SELECT month, sum(positive_balances)::BIGINT AS total FROM account_months GROUP BY month)
