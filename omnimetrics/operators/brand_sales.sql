-- Daily sales, distinct orders and distinct buyers per brand and channel.
SELECT l.date, l.website_name IS DISTINCT FROM '0' AS is_online, p.brand_id AS brand_id,
       CAST(COALESCE(SUM(l.sales), 0) AS DECIMAL(28,2)) AS sales,
       COUNT(DISTINCT l.order_id) AS orders, COUNT(DISTINCT l.member_id) AS buyers_count
FROM purchase_record l JOIN product_info p ON l.product_id = p.product_id
WHERE p.brand_id IS NOT NULL
GROUP BY 1, 2, 3
