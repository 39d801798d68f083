WITH RECURSIVE occurrences(txn_id, ids) AS (
    SELECT txn_id, [prod_id] FROM contents
    UNION ALL
    SELECT txn_id, ids || [prod_id]
    FROM occurrences JOIN contents USING (txn_id)
    WHERE prod_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, prod_id) >= (SELECT greatest(5, count(DISTINCT txn_id) * 0.002) FROM lines)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS basket_count
FROM occurrences
WHERE len(ids) > 1
GROUP BY ids
