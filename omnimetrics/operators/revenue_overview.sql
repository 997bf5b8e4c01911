-- Daily member / non-member revenue and orders per site, sign-ups and running member total.
WITH measured AS (
    SELECT date, website_name,
           CAST(COALESCE(SUM(CASE WHEN is_member THEN revenue END), 0) AS DECIMAL(28,2)) AS member_revenue,
           COUNT(CASE WHEN is_member THEN order_id END) AS member_orders,
           CAST(COALESCE(SUM(CASE WHEN NOT is_member THEN revenue END), 0) AS DECIMAL(28,2)) AS not_member_revenue,
           COUNT(CASE WHEN NOT is_member THEN order_id END) AS not_member_orders
    FROM order_record
    WHERE date IS NOT NULL AND website_name IS NOT NULL AND is_member IS NOT NULL
    GROUP BY date, website_name
),
signups AS (
    SELECT register_date AS date, website_name, COUNT(*) AS new_member_count
    FROM member_info
    WHERE is_member AND register_date IS NOT NULL AND website_name IS NOT NULL
    GROUP BY register_date, website_name
),
joined AS (
    SELECT COALESCE(m.date, s.date) AS date,
           COALESCE(m.website_name, s.website_name) AS website_name,
           CAST(COALESCE(m.member_revenue, 0) AS DECIMAL(28,2)) AS member_revenue,
           CAST(COALESCE(m.member_orders, 0) AS BIGINT) AS member_orders,
           CAST(COALESCE(m.not_member_revenue, 0) AS DECIMAL(28,2)) AS not_member_revenue,
           CAST(COALESCE(m.not_member_orders, 0) AS BIGINT) AS not_member_orders,
           CAST(COALESCE(s.new_member_count, 0) AS BIGINT) AS new_member_count
    FROM measured m
    FULL OUTER JOIN signups s ON m.date = s.date AND m.website_name = s.website_name
)
SELECT date, website_name, member_revenue, member_orders, not_member_revenue, not_member_orders,
       new_member_count,
       CAST(SUM(new_member_count) OVER (PARTITION BY website_name ORDER BY date) AS BIGINT) AS member_count
FROM joined
