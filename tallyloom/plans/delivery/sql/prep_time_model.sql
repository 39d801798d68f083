SELECT observations, mean_y - slope * mean_x AS intercept_minutes, slope AS minutes_per_pizza, r_squared
FROM (
    SELECT count(*) AS observations, avg(x) AS mean_x, avg(y) AS mean_y,
           if(min(x) < max(x), covar_pop(x, y) / var_pop(x), NULL) AS slope,
           if(min(x) < max(x) AND min(y) < max(y), pow(corr(x, y), 2), NULL) AS r_squared
    FROM (SELECT pizza_count AS x, wait_minutes AS y FROM deliveries WHERE wait_minutes >= 0)
)
