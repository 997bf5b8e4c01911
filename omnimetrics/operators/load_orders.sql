-- The order table with its declared columns.
SELECT order_id, date, time, website_name, is_member, member_id, source, city, region,
       CAST(revenue AS DECIMAL(18,2)) AS revenue
FROM order_record
