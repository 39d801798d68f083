WITH RECURSIVE nets AS MATERIALIZED (
    SELECT customer_id, txn_date, sum(amount)::DOUBLE AS net FROM movements GROUP BY ALL
), nights(customer_id, day, interest, balance) AS (
    SELECT customer_id, min(txn_date) - 1, NULL::DOUBLE, 0::DOUBLE FROM nets GROUP BY customer_id
    UNION ALL
    SELECT customer_id, day, greatest(evening, 0) * rate, evening + greatest(evening, 0) * rate
    FROM (
        SELECT n.customer_id, n.day + 1 AS day, n.balance + coalesce(net, 0) AS evening, pow(1.06, 1 / 365) - 1 AS rate
        FROM nights AS n LEFT JOIN nets ON nets.customer_id = n.customer_id AND txn_date = n.day + 1
        WHERE n.day < (SELECT max(txn_date) FROM nets)
    )
)
SELECT customer_id, date_trunc('month', day)::DATE AS month,
       sum(interest) AS interest_earned, arg_max(balance, day) AS closing_balance
FROM nights
WHERE interest IS NOT NULL
GROUP BY ALL
