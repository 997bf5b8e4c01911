-- Age at purchase and its band for every member order row.
WITH aged AS (
    SELECT o.order_id, o.member_id, CAST(round((o.date - m.birth_date) / 365.0) AS INTEGER) AS age
    FROM order_record o
    LEFT JOIN (SELECT * FROM member_info WHERE is_member) m ON o.member_id = m.member_id
    WHERE o.is_member
)
SELECT order_id, member_id, age,
       CASE WHEN age BETWEEN 0 AND 15 THEN '<16' WHEN age BETWEEN 16 AND 25 THEN '16-25'
            WHEN age BETWEEN 26 AND 35 THEN '26-35' WHEN age BETWEEN 36 AND 45 THEN '36-45'
            WHEN age BETWEEN 46 AND 55 THEN '46-55' WHEN age BETWEEN 56 AND 65 THEN '56-65'
            WHEN age BETWEEN 66 AND 150 THEN '>65' END AS age_group
FROM aged
