-- Totals, each product, and members against others, for the whole days from start_date through end_date.
WITH lines AS (
    SELECT txn_id, prod_id, member, qty, bigint(qty) * price AS gross,
           bigint(qty) * price * (100L - discount) AS net_cents
    FROM {basket_lines}
    WHERE month BETWEEN trunc(start_date, 'month') AND end_date
      AND start_txn_time >= CAST(start_date AS timestamp_ntz)
      AND start_txn_time < CAST(end_date + 1 AS timestamp_ntz)
), baskets AS (
    SELECT IF(bool_or(member), 'Member', 'Non-Member') AS customer_type,
           sum(qty) AS qty, sum(gross) AS gross, sum(net_cents) AS net_cents
    FROM lines
    GROUP BY txn_id
), sold AS (
    SELECT prod_id, sum(qty) AS qty, sum(gross) AS gross, sum(net_cents) AS net_cents,
           count(DISTINCT txn_id) AS transactions
    FROM lines
    GROUP BY prod_id
), sections AS (
    SELECT IF(customer_type IS NULL, 'High Level', 'Membership') AS report_section,
           coalesce(customer_type, 'all') AS label, NULL AS segment_name, NULL AS category_name,
           sum(qty) AS qty, sum(gross) AS gross, sum(net_cents) AS net_cents, count(*) AS transactions
    FROM baskets
    GROUP BY ROLLUP (customer_type)
    UNION ALL
    SELECT 'Product', string(prod_id), segment_name, category_name, qty, gross, net_cents, transactions
    FROM sold
    JOIN {vw_products} USING (prod_id)
)
SELECT report_section, label, segment_name, category_name, qty AS total_qty, gross AS gross_revenue,
       CAST(net_cents * 0.01 AS decimal(24,2)) AS net_revenue,
       CAST((gross * 100 - net_cents) * 0.01 AS decimal(24,2)) AS total_discount,
       transactions,
       -- Cut off at a tenth of a cent, so that the cast is the only rounding.
       CAST((net_cents * 10.0 div transactions) * 0.001 AS decimal(18,2)) AS avg_revenue_per_txn
FROM sections
WHERE transactions > 0
