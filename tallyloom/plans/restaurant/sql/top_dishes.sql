SELECT (row_number() OVER (ORDER BY sum(quantity) DESC, product_id))::INT AS sales_rank,
       product_id, product_name, sum(quantity)::BIGINT AS total_quantity_sold
FROM restaurant_lines JOIN dishes USING (product_id)
GROUP BY product_id, product_name
QUALIFY sales_rank <= 5
