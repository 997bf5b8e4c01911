-- Registering and buying member ids per revenue_overview row, as arrays.
WITH overview AS ({{revenue_overview}}),
registered AS (
    SELECT register_date AS date, website_name, list(member_id ORDER BY member_id) AS ids
    FROM member_info
    WHERE is_member AND register_date IS NOT NULL AND website_name IS NOT NULL AND member_id IS NOT NULL
    GROUP BY 1, 2
),
consumed AS (
    SELECT date, website_name, list(member_id ORDER BY member_id) AS ids
    FROM order_record
    WHERE is_member AND website_name IS NOT NULL AND member_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT v.date, v.website_name, v.member_count,
       COALESCE(r.ids, CAST([] AS BIGINT[])) AS registered_members,
       COALESCE(c.ids, CAST([] AS BIGINT[])) AS consumed_members
FROM overview v
LEFT JOIN registered r ON v.date = r.date AND v.website_name = r.website_name
LEFT JOIN consumed c ON v.date = c.date AND v.website_name = c.website_name
