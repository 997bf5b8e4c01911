-- Lifetime purchase summary per member with orders.
SELECT member_id, MIN(date) AS first_order_date, MAX(date) AS last_order_date, COUNT(*) AS orders,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(28,2)) AS revenue,
       COUNT(DISTINCT date) AS active_days, COUNT(DISTINCT website_name) AS sites
FROM order_record
WHERE is_member AND member_id IS NOT NULL
GROUP BY member_id
