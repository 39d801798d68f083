SELECT a.prod_id AS prod_id_1, b.prod_id AS prod_id_2, c.prod_id AS prod_id_3,
       a.style_name AS style_1, b.style_name AS style_2, c.style_name AS style_3, count(*) AS combo_count
FROM contents AS a JOIN contents AS b USING (txn_id) JOIN contents AS c USING (txn_id)
WHERE a.prod_id < b.prod_id AND b.prod_id < c.prod_id
GROUP BY ALL
ORDER BY combo_count DESC, prod_id_1, prod_id_2, prod_id_3
LIMIT 1
