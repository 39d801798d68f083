SELECT customer_id, count(*) AS txn_count, max(txn_date) AS last_txn_date,
       sum(txn_amount::BIGINT * if(txn_type = 'deposit', 1, -1))::BIGINT AS balance,
       greatest(balance, 0) AS data_allocated_gb
FROM bank_transactions
WHERE txn_type IN ('deposit', 'withdrawal', 'purchase')
GROUP BY customer_id
