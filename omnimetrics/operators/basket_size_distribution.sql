-- Per day and channel, the number of orders holding each number of distinct products.
WITH sizes AS (
    SELECT date, website_name IS DISTINCT FROM '0' AS is_online, order_id,
           CAST(COUNT(DISTINCT product_id) AS INTEGER) AS products
    FROM purchase_record
    WHERE product_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT date, is_online, products, COUNT(*) AS orders FROM sizes GROUP BY 1, 2, 3
