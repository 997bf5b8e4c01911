-- Members won per month, channel and source of their first order, and their spend since.
WITH o AS (
    SELECT * FROM order_record WHERE is_member AND member_id IS NOT NULL
), firsts AS (
    SELECT member_id, date AS first_date, website_name IS DISTINCT FROM '0' AS is_online, source
    FROM o QUALIFY ROW_NUMBER() OVER (PARTITION BY member_id ORDER BY date, order_id) = 1
), spent AS (
    SELECT member_id, SUM(revenue) FILTER (date <= first_date + 30) AS r30,
           SUM(revenue) FILTER (date <= first_date + 90) AS r90,
           SUM(revenue) FILTER (date <= first_date + 365) AS r365
    FROM o JOIN firsts USING (member_id) GROUP BY member_id
), months AS (
    SELECT CAST(date_trunc('month', first_date) AS DATE) AS first_month, is_online, firsts.source, COUNT(*) AS members,
           SUM(r30) AS r30, SUM(r90) AS r90, SUM(r365) AS r365
    FROM firsts JOIN spent USING (member_id) WHERE firsts.source IS NOT NULL GROUP BY 1, 2, 3
), newest AS (SELECT MAX(date) AS day FROM o)
SELECT first_month, is_online, source, members,
       CASE WHEN last_day(first_month) + 30 <= day THEN CAST(COALESCE(r30, 0) AS DECIMAL(28,2)) END AS revenue_30,
       CASE WHEN last_day(first_month) + 90 <= day THEN CAST(COALESCE(r90, 0) AS DECIMAL(28,2)) END AS revenue_90,
       CASE WHEN last_day(first_month) + 365 <= day THEN CAST(COALESCE(r365, 0) AS DECIMAL(28,2)) END AS revenue_365
FROM months, newest
