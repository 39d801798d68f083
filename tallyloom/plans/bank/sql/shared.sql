WITH movements AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month,
           txn_amount::BIGINT * if(txn_type = 'deposit', 1, -1) AS amount,
           row_number() OVER (PARTITION BY customer_id ORDER BY txn_date, txn_type, txn_amount) AS txn_number
    FROM bank_transactions
    WHERE txn_type IN ('deposit', 'withdrawal', 'purchase')
), ledger AS (
    SELECT *, (sum(amount) OVER (PARTITION BY customer_id ORDER BY txn_number))::BIGINT AS balance FROM movements
), account_months AS (
    SELECT customer_id, month, sum(amount)::BIGINT AS net_amount, arg_max(balance, txn_number) AS closing_balance,
           avg(balance) AS mean_balance, sum(greatest(balance, 0)) AS positive_balances
    FROM ledger GROUP BY ALL
), allocations AS (
    FROM (
        SELECT (month + INTERVAL 1 MONTH)::DATE AS month,
               sum(greatest(closing_balance, 0))::BIGINT AS option_1_prev_month_end
        FROM account_months GROUP BY ALL
    ) FULL JOIN (
        SELECT month, sum(greatest(mean_balance, 0)) AS option_2_avg_30d,
               sum(positive_balances)::BIGINT AS option_3_realtime
        FROM account_months GROUP BY ALL
    ) USING (month)
), regions AS (
    SELECT id AS region_id, name AS region_name FROM lookups WHERE kind = 'region'
)
