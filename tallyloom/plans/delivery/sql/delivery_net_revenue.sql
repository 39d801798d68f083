SELECT total_revenue, (total_revenue + extras)::BIGINT AS revenue_with_extras,
       pay::DECIMAL(24,2) AS total_runner_pay, (total_revenue - pay)::DECIMAL(24,2) AS net_revenue
FROM (
    SELECT coalesce(sum(if(pizza_name = 'Smokehouse', 12, 10)), 0)::BIGINT AS total_revenue,
           coalesce(sum(len(extras)), 0) AS extras,
           (SELECT coalesce(sum(km), 0) * 0.30 FROM runs WHERE delivered) AS pay
    FROM pizzas JOIN menu USING (pizza_id)
    WHERE delivered
)
