-- Revenue of all stores together per day and hour of day.
SELECT date, TRY_CAST(split_part(time, ':', 1) AS INTEGER) AS hour,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(28,2)) AS revenue
FROM order_record
WHERE website_name = '0' AND date IS NOT NULL AND TRY_CAST(split_part(time, ':', 1) AS INTEGER) IS NOT NULL
GROUP BY 1, 2
