SELECT customer_id, month, net_amount, closing_balance FROM account_months
