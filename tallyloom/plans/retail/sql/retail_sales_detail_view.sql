SELECT txn_id, start_txn_time, member, prod_id, product_name, category_name, segment_name, style_name,
       qty, price AS listed_price, discount,
       (gross - net)::DECIMAL(24,2) AS discount_amount, net::DECIMAL(24,2) AS net_revenue
FROM lines JOIN products USING (prod_id)
