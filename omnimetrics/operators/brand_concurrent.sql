-- Per day and channel, the number of orders holding each pair of different brand values.
WITH items AS (
    SELECT DISTINCT l.date, l.website_name IS DISTINCT FROM '0' AS is_online, l.order_id, p.brand_id AS item
    FROM purchase_record l JOIN product_info p ON l.product_id = p.product_id
    WHERE p.brand_id IS NOT NULL
)
SELECT a.date, a.is_online, a.item AS brand_1, b.item AS brand_2, COUNT(*) AS orders
FROM items a JOIN items b
  ON a.date = b.date AND a.is_online = b.is_online AND a.order_id = b.order_id AND a.item < b.item
GROUP BY 1, 2, 3, 4
