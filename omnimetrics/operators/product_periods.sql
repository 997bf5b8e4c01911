-- Per product with a line in the trailing year: year sales and the two 90-day period sums.
WITH sold AS (SELECT date, product_id, sales FROM purchase_record WHERE product_id IS NOT NULL),
latest AS (SELECT MAX(date) AS l FROM sold)
SELECT s.product_id,
       CAST(COALESCE(SUM(COALESCE(s.sales, 0)), 0) AS DECIMAL(28,2)) AS sales,
       CAST(SUM(CASE WHEN s.date > CAST(l - INTERVAL 90 DAY AS DATE) THEN COALESCE(s.sales, 0) END) AS DECIMAL(28,2)) AS recent_sales,
       CAST(SUM(CASE WHEN s.date > CAST(l - INTERVAL 180 DAY AS DATE) AND s.date <= CAST(l - INTERVAL 90 DAY AS DATE)
                     THEN COALESCE(s.sales, 0) END) AS DECIMAL(28,2)) AS previous_sales
FROM sold s, latest
WHERE s.date > CAST(l - INTERVAL 1 YEAR AS DATE) AND s.date <= l
GROUP BY s.product_id
