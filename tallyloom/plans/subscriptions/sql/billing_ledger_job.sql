WITH runs AS (
    SELECT run, last_day(DATE '2020-01-01' + to_months(run)) AS run_date, least(run_date, DATE '2020-12-31') AS cutoff
    FROM range(13) AS numbers(run)
), seen AS (
    SELECT *, lag(plan_id) OVER timeline AS previous_plan, lead(start_date) OVER timeline AS next_start
    FROM runs JOIN changes ON start_date <= run_date - 7 AND start_date <= cutoff
    WINDOW timeline AS (PARTITION BY run, customer_id ORDER BY start_date, plan_id)
), dates AS (
    SELECT *, (start_date + to_months(unnest(range(date_diff('month', start_date, cutoff) + 1))))::DATE AS payment_date
    FROM seen
), due AS (
    SELECT run, customer_id, payment_date, plan_id,
           [9.90, 19.90, if(previous_plan = 1, 189.10, 199.00)][plan_id] AS price
    FROM dates
    WHERE (plan_id = 3 AND payment_date = start_date)
       OR (plan_id IN (1, 2) AND payment_date < coalesce(next_start, 'infinity'))
), due_before AS (
    SELECT * REPLACE (run + 1 AS run) FROM due
), entries AS (
    SELECT *, 'charge' AS entry_type, price AS amount FROM (FROM due EXCEPT FROM due_before)
    UNION ALL
    SELECT *, 'reversal', -price FROM (FROM due_before EXCEPT FROM due)
)
SELECT run_date, customer_id, payment_date, entry_type, plan_id, amount::DECIMAL(6,2) AS amount
FROM entries JOIN runs USING (run)
