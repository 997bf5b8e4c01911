-- Each member's first order day and the days from registration to it.
WITH firsts AS (
    SELECT member_id, MIN(date) AS first_order_date
    FROM order_record WHERE is_member AND member_id IS NOT NULL GROUP BY member_id
)
SELECT m.member_id, m.website_name, m.register_date, f.first_order_date,
       CAST(f.first_order_date - m.register_date AS INTEGER) AS days_to_first_order
FROM member_info m LEFT JOIN firsts f ON m.member_id = f.member_id
WHERE m.is_member
