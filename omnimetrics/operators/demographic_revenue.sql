-- Member revenue, orders and buyers by gender, age band and new-member flag.
WITH info AS ({{member_revenue_info}})
SELECT date, is_online, gender, age_group, is_new_member,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(orders) AS BIGINT) AS orders, COUNT(DISTINCT member_id) AS members
FROM info
GROUP BY 1, 2, 3, 4, 5
