-- Revenue and orders of each store per day and hour of day.
SELECT date, source AS store_id, TRY_CAST(split_part(time, ':', 1) AS INTEGER) AS hour,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(28,2)) AS revenue, COUNT(order_id) AS orders
FROM order_record
WHERE website_name = '0' AND date IS NOT NULL AND source IS NOT NULL
  AND TRY_CAST(split_part(time, ':', 1) AS INTEGER) IS NOT NULL
GROUP BY 1, 2, 3
