-- Per product, buyers and buyers with two or more distinct orders of it.
WITH per_buyer AS (
    SELECT product_id, member_id, COUNT(DISTINCT order_id) AS orders
    FROM purchase_record WHERE product_id IS NOT NULL AND member_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT product_id, COUNT(*) AS buyers, COUNT(CASE WHEN orders >= 2 THEN 1 END) AS repeat_buyers,
       COUNT(CASE WHEN orders >= 2 THEN 1 END) / CAST(COUNT(*) AS DOUBLE) AS repeat_rate
FROM per_buyer GROUP BY product_id
