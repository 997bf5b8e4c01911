-- Online member revenue by traffic source; store revenue by membership label.
WITH tagged AS (
    SELECT date, TRUE AS is_online, source, revenue
    FROM order_record
    WHERE is_member AND website_name IS DISTINCT FROM '0'
    UNION ALL
    SELECT date, FALSE AS is_online, CASE WHEN is_member THEN '會員' ELSE '非會員' END AS source, revenue
    FROM order_record
    WHERE website_name = '0' AND is_member IS NOT NULL
)
SELECT date, is_online, source, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(28,2)) AS revenue
FROM tagged
WHERE date IS NOT NULL AND source IS NOT NULL
GROUP BY date, is_online, source
