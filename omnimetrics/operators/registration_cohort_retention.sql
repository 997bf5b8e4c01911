-- Members of each registration month active in each later month.
WITH cohorts AS (
    SELECT member_id, CAST(date_trunc('month', register_date) AS DATE) AS cohort_month
    FROM member_info WHERE is_member AND register_date IS NOT NULL
),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1),
active AS (
    SELECT c.cohort_month, o.member_id,
           CAST((year(o.date) * 12 + month(o.date)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS month_offset
    FROM order_record o JOIN cohorts c ON o.member_id = c.member_id
    WHERE o.is_member
)
SELECT a.cohort_month, a.month_offset, s.cohort_size, COUNT(DISTINCT a.member_id) AS active_members
FROM active a JOIN sizes s ON a.cohort_month = s.cohort_month
WHERE a.month_offset >= 0
GROUP BY 1, 2, 3
