SELECT period, count(*) AS num_customers,
       avg(orders)::DECIMAL(38,9)::DECIMAL(18,2) AS avg_orders_per_customer,
       avg(spent / orders)::DECIMAL(38,9)::DECIMAL(18,2) AS avg_order_value
FROM (
    SELECT customer_id, if(order_date < join_date, 'pre_membership', 'post_membership') AS period,
           count(DISTINCT order_id) AS orders, sum(amount) AS spent
    FROM priced JOIN members USING (customer_id)
    GROUP BY ALL
)
GROUP BY period
