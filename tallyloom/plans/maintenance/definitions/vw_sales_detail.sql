-- Each basket line of a product, with its place in the tree, its discount and its net revenue.
SELECT {product_hint} txn_id, start_txn_time, member, prod_id, product_name, category_name, segment_name, style_name,
       qty, price AS listed_price, discount,
       CAST(bigint(qty) * price * discount * 0.01 AS decimal(24,2)) AS discount_amount,
       CAST(bigint(qty) * price * (100L - discount) * 0.01 AS decimal(24,2)) AS net_revenue
FROM {basket_lines}
JOIN {vw_products} AS product USING (prod_id)
