SELECT prod_id, style_name, count(*) AS txns_with_product,
       (100 * count(*) / (SELECT count(DISTINCT txn_id) FROM lines))::DECIMAL(38,9)::DECIMAL(18,2) AS penetration_pct
FROM contents
GROUP BY prod_id, style_name
