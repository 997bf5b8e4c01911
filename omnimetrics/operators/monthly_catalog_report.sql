-- Monthly sales, orders and buyers at four levels of the catalog.
WITH l AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, order_id, member_id, sales,
           business_id, category_id, brand_id
    FROM purchase_record LEFT JOIN product_info USING (product_id)
), levels AS (
    SELECT month, NULL AS business_id, NULL AS category_id, NULL AS brand_id, order_id, member_id, sales FROM l
    UNION ALL SELECT month, business_id, NULL, NULL, order_id, member_id, sales FROM l WHERE business_id IS NOT NULL
    UNION ALL SELECT month, business_id, category_id, NULL, order_id, member_id, sales
              FROM l WHERE business_id IS NOT NULL AND category_id IS NOT NULL
    UNION ALL SELECT month, business_id, category_id, brand_id, order_id, member_id, sales
              FROM l WHERE business_id IS NOT NULL AND category_id IS NOT NULL AND brand_id IS NOT NULL
)
SELECT month, business_id, category_id, brand_id, CAST(COALESCE(SUM(sales), 0) AS DECIMAL(28,2)) AS sales,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT member_id) AS buyers_count
FROM levels GROUP BY 1, 2, 3, 4
