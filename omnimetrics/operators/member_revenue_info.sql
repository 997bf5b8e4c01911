-- Daily spend per member and channel with gender, age band and new-member flag.
WITH mo AS (
    SELECT o.date, o.website_name IS DISTINCT FROM '0' AS is_online, o.member_id, o.revenue, o.order_id,
           m.gender, m.register_date, m.birth_date
    FROM order_record o
    LEFT JOIN (SELECT * FROM member_info WHERE is_member) m ON o.member_id = m.member_id
    WHERE o.is_member
),
aged AS (
    SELECT *, CAST(round((date - birth_date) / 365.0) AS INTEGER) AS age,
           COALESCE(date - register_date <= 30, FALSE) AS is_new_member
    FROM mo
)
SELECT date, is_online, member_id, gender,
       CASE WHEN age BETWEEN 0 AND 15 THEN '<16' WHEN age BETWEEN 16 AND 25 THEN '16-25'
            WHEN age BETWEEN 26 AND 35 THEN '26-35' WHEN age BETWEEN 36 AND 45 THEN '36-45'
            WHEN age BETWEEN 46 AND 55 THEN '46-55' WHEN age BETWEEN 56 AND 65 THEN '56-65'
            WHEN age BETWEEN 66 AND 150 THEN '>65' END AS age_group,
       is_new_member,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(28,2)) AS revenue, COUNT(order_id) AS orders
FROM aged
WHERE member_id IS NOT NULL AND gender IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
