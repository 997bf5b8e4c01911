-- Daily member revenue and orders per site, new members against the rest.
WITH flagged AS (
    SELECT o.date, o.website_name, o.revenue, o.order_id,
           COALESCE(o.date - m.register_date <= 30, FALSE) AS is_new
    FROM order_record o
    LEFT JOIN (SELECT * FROM member_info WHERE is_member) m ON o.member_id = m.member_id
    WHERE o.is_member AND o.website_name IS NOT NULL
)
SELECT date, website_name,
       CAST(COALESCE(SUM(CASE WHEN is_new THEN revenue END), 0) AS DECIMAL(28,2)) AS new_revenue,
       COUNT(CASE WHEN is_new THEN order_id END) AS new_orders,
       CAST(COALESCE(SUM(CASE WHEN NOT is_new THEN revenue END), 0) AS DECIMAL(28,2)) AS existing_revenue,
       COUNT(CASE WHEN NOT is_new THEN order_id END) AS existing_orders
FROM flagged
GROUP BY 1, 2
