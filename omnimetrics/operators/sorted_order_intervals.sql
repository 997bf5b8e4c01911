-- The order intervals, numbered by date, member and order.
WITH numbered AS (
    SELECT date, website_name, member_id, order_id, ROW_NUMBER() OVER (PARTITION BY order_id) AS copy
    FROM order_record WHERE is_member
), gaps AS (
    SELECT *, CASE WHEN member_id IS NOT NULL THEN CAST(date - LAG(date) OVER (
                  PARTITION BY member_id ORDER BY date, order_id, copy) AS INTEGER) END AS interval_all,
              CASE WHEN member_id IS NOT NULL AND website_name IS NOT NULL THEN CAST(date - LAG(date) OVER (
                  PARTITION BY member_id, website_name ORDER BY date, order_id, copy) AS INTEGER) END AS "interval"
    FROM numbered
)
SELECT ROW_NUMBER() OVER (ORDER BY date, member_id NULLS LAST, order_id, copy) AS position,
       date, website_name, member_id, interval_all, "interval"
FROM gaps
