-- Products whose last 90 days sold at least 1.5 times the 90 days before.
WITH periods AS ({{product_periods}}),
filled AS (
    SELECT *, COALESCE(recent_sales, 1) AS r, COALESCE(previous_sales, 1) AS p FROM periods
    WHERE recent_sales IS NOT NULL OR previous_sales IS NOT NULL
)
SELECT product_id, recent_sales, previous_sales FROM filled
WHERE CASE WHEN p > 0 THEN 2 * r >= 3 * p WHEN p = 0 THEN r > 0 ELSE 2 * r <= 3 * p END
