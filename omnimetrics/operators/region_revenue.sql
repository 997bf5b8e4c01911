-- Member revenue and orders per day and channel, by shipping address and by member address.
WITH mo AS (
    SELECT date, website_name IS DISTINCT FROM '0' AS is_online, member_id, city, region, revenue, order_id
    FROM order_record WHERE is_member
),
members AS (
    SELECT member_id, city, region FROM member_info WHERE is_member
)
SELECT date, is_online, city, region,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(28,2)) AS revenue,
       COUNT(order_id) AS orders, 'shipping' AS type
FROM mo
WHERE date IS NOT NULL AND city IS NOT NULL AND region IS NOT NULL
GROUP BY date, is_online, city, region
UNION ALL
SELECT mo.date, mo.is_online, m.city, m.region,
       CAST(COALESCE(SUM(mo.revenue), 0) AS DECIMAL(28,2)) AS revenue,
       COUNT(mo.order_id) AS orders, 'member' AS type
FROM mo JOIN members m ON mo.member_id = m.member_id
WHERE mo.date IS NOT NULL AND m.city IS NOT NULL AND m.region IS NOT NULL
GROUP BY mo.date, mo.is_online, m.city, m.region
