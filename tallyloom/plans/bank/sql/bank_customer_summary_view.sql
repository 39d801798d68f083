SELECT customer_id, region_name, node_id, start_date AS node_start, end_date AS node_end, txn_date, txn_type,
       txn_amount,
       txn_amount::BIGINT * MAP {'deposit': 1, 'withdrawal': -1, 'purchase': -1}[txn_type] AS signed_amount
FROM bank_transactions JOIN customer_nodes USING (customer_id) JOIN regions USING (region_id)
WHERE end_date = DATE '9999-12-31'
