SELECT month, count(*) AS qualifying_customers
FROM (
    SELECT customer_id, month FROM movements WHERE txn_type = 'deposit' GROUP BY ALL HAVING count(*) > 1
    INTERSECT
    SELECT customer_id, month FROM movements WHERE txn_type != 'deposit'
)
GROUP BY month
