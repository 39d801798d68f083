WITH dishes AS (
    SELECT id AS product_id, name AS product_name, category, price, cost FROM lookups WHERE kind = 'dish'
), stores AS (
    SELECT id AS store_id, name AS store_name, city FROM lookups WHERE kind = 'store'
), priced AS (
    SELECT *, price::DECIMAL(24,2) * quantity AS amount
    FROM restaurant_lines JOIN dishes USING (product_id)
    WHERE price IS NOT NULL
), members AS (
    SELECT customer_id, join_date FROM restaurant_customers WHERE join_date IS NOT NULL
)
