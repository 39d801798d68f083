SELECT txn_type, count(*) AS txn_count, sum(txn_amount)::BIGINT AS total_amount,
       count(DISTINCT customer_id) AS customer_count,
       (txn_count / customer_count)::DECIMAL(38,9)::DECIMAL(18,2) AS avg_count_per_customer,
       (total_amount / customer_count)::DECIMAL(38,9)::DECIMAL(18,2) AS avg_amount_per_customer
FROM bank_transactions
GROUP BY txn_type
