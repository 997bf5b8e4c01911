-- The ascending set of distinct products of each order, per day and channel.
SELECT date, website_name IS DISTINCT FROM '0' AS is_online, order_id,
       COALESCE(list_sort(list(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL)), CAST([] AS BIGINT[])) AS products
FROM purchase_record
GROUP BY 1, 2, 3
