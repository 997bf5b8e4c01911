-- Per month, members buying only online, only in stores, or both.
WITH per_member AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, member_id,
           bool_or(website_name IS DISTINCT FROM '0') AS any_online,
           bool_or(website_name IS NOT DISTINCT FROM '0') AS any_store
    FROM order_record
    WHERE is_member AND member_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT month,
       COUNT(CASE WHEN any_online AND NOT any_store THEN 1 END) AS online_only,
       COUNT(CASE WHEN any_store AND NOT any_online THEN 1 END) AS offline_only,
       COUNT(CASE WHEN any_online AND any_store THEN 1 END) AS "both"
FROM per_member
GROUP BY month
