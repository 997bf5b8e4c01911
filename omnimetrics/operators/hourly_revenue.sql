-- Member revenue and orders per day, site and hour of day.
SELECT date, website_name, TRY_CAST(split_part(time, ':', 1) AS INTEGER) AS hour,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(28,2)) AS revenue, COUNT(order_id) AS orders
FROM order_record
WHERE is_member AND date IS NOT NULL AND website_name IS NOT NULL
  AND TRY_CAST(split_part(time, ':', 1) AS INTEGER) IS NOT NULL
GROUP BY 1, 2, 3
