-- Unsold, hot, growing or niche label of every catalog product.
WITH periods AS ({{product_periods}}),
hot AS ({{hot_products}}),
growing AS ({{growing_products}})
SELECT c.product_id,
       CASE WHEN p.product_id IS NULL THEN '未購買'
            WHEN h.product_id IS NOT NULL THEN '熱銷'
            WHEN g.product_id IS NOT NULL THEN '成長'
            ELSE '小眾' END AS "group"
FROM product_info c
LEFT JOIN periods p ON c.product_id = p.product_id
LEFT JOIN hot h ON c.product_id = h.product_id
LEFT JOIN growing g ON c.product_id = g.product_id
