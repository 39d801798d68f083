WITH dated AS (
    SELECT * EXCLUDE (week_date), try(make_date(2000 + parts[3]::INT, parts[2]::INT, parts[1]::INT)) AS week_date
    FROM (
        SELECT *, string_split(week_date, '/') AS parts
        FROM weekly_sales WHERE regexp_full_match(week_date, '\d{1,2}/\d{1,2}/\d{2}')
    )
), clean AS (
    SELECT week_date, ((dayofyear(week_date) + 6) // 7)::INT AS week_number,
           month(week_date)::INT AS month_number, year(week_date)::INT AS calendar_year,
           region, platform, coalesce(segment, 'unknown') AS segment,
           CASE segment[-1] WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged'
                            WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
           CASE segment[1] WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'unknown' END AS demographic,
           customer_type, transactions, sales::DECIMAL(24,2) AS sales,
           (sales / nullif(transactions, 0))::DECIMAL(38,9)::DECIMAL(18,2) AS avg_transaction
    FROM dated
    WHERE week_date IS NOT NULL
)
