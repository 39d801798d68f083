SELECT customer_id, txn_number, txn_date, txn_type, txn_amount, balance AS running_balance FROM ledger
