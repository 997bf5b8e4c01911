-- Days since the member's previous order, overall and on the same site.
-- Copies of one order are numbered so that both windows order them alike.
WITH numbered AS (
    SELECT date, website_name, member_id, order_id,
           ROW_NUMBER() OVER (PARTITION BY order_id) AS copy
    FROM order_record
    WHERE is_member
)
SELECT date, website_name, member_id,
       CASE WHEN member_id IS NOT NULL THEN CAST(date - LAG(date) OVER (
           PARTITION BY member_id ORDER BY date, order_id, copy) AS INTEGER) END AS interval_all,
       CASE WHEN member_id IS NOT NULL AND website_name IS NOT NULL THEN CAST(date - LAG(date) OVER (
           PARTITION BY member_id, website_name ORDER BY date, order_id, copy) AS INTEGER) END AS "interval"
FROM numbered
