-- Revenue per day and source (the default keys).
SELECT date, source, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(28,2)) AS revenue
FROM order_record
WHERE date IS NOT NULL AND source IS NOT NULL
GROUP BY date, source
