SELECT if(join_date IS NULL, 'Not a Member', coalesce(tier, 'Silver')) AS tier,
       count(DISTINCT customer_id) AS num_customers,
       sum(amount)::DECIMAL(24,2) AS total_revenue,
       (total_revenue / num_customers)::DECIMAL(38,9)::DECIMAL(18,2) AS avg_revenue_per_customer
FROM priced JOIN restaurant_customers USING (customer_id)
GROUP BY 1
