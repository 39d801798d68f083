-- Each account movement with its sign, once for every current period of its customer in a known region.
SELECT customer_id, region.name AS region_name, period.node_id,
       period.start_date AS node_start, period.end_date AS node_end,
       txn_date, txn_type, txn_amount, {signed_amount} AS signed_amount
FROM {customer_nodes} AS period
JOIN {lookups} AS region ON region.id = period.region_id AND region.kind = 'region'
JOIN {bank_transactions} USING (customer_id)
WHERE period.end_date = {open_end}
