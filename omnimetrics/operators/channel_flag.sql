-- Orders with the site replaced by an online flag.
SELECT order_id, date, time, website_name IS DISTINCT FROM '0' AS is_online, is_member, member_id,
       source, city, region, revenue, updated_at
FROM order_record
