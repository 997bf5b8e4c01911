-- Products and trailing-year sales per product group.
WITH groups AS ({{product_group}}),
periods AS ({{product_periods}})
SELECT g."group", COUNT(*) AS products, CAST(COALESCE(SUM(p.sales), 0) AS DECIMAL(38,2)) AS sales
FROM groups g LEFT JOIN periods p ON g.product_id = p.product_id
GROUP BY 1
