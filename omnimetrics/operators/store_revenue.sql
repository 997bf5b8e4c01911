-- Daily revenue of each physical store.
SELECT date, source AS store_id, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(28,2)) AS revenue
FROM order_record
WHERE website_name = '0' AND date IS NOT NULL AND source IS NOT NULL
GROUP BY date, source
