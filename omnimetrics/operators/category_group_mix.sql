-- Products per category and product group.
WITH groups AS ({{product_group}})
SELECT c.category_id, g."group", COUNT(*) AS products
FROM product_info c JOIN groups g ON c.product_id = g.product_id
WHERE c.category_id IS NOT NULL
GROUP BY 1, 2
