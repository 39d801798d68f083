WITH due AS (
    SELECT *, (start_date + to_months(unnest(range(date_diff('month', start_date, DATE '2020-12-31') + 1))))::DATE
               AS payment_date
    FROM linked
)
SELECT customer_id, plan_id, plan_name, payment_date,
       ([9.90, 19.90, if(previous_plan = 1, 189.10, 199.00)][plan_id])::DECIMAL(6,2) AS amount,
       (row_number() OVER (PARTITION BY customer_id ORDER BY payment_date))::INT AS payment_order
FROM due
WHERE (plan_id = 3 AND payment_date = start_date)
   OR (plan_id IN (1, 2) AND payment_date < coalesce(next_start, 'infinity'))
