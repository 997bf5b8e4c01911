-- Revenue and order count per day and site (the default keys).
SELECT date, website_name, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(28,2)) AS revenue, COUNT(order_id) AS orders
FROM order_record
WHERE date IS NOT NULL AND website_name IS NOT NULL
GROUP BY date, website_name
