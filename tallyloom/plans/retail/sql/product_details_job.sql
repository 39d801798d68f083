SELECT prod_id AS style_id, list_price AS price, product_name, category_id, segment_id,
       category_name, segment_name, style_name
FROM products
