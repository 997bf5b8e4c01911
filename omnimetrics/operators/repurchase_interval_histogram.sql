-- Occurrences of each repurchase interval per site.
WITH intervals AS ({{member_order_interval}})
SELECT website_name, "interval", COUNT(*) AS orders
FROM intervals
WHERE website_name IS NOT NULL AND "interval" IS NOT NULL
GROUP BY 1, 2
