-- Each order's revenue beside the sum of its line sales.
WITH o AS (SELECT order_id, MAX(revenue) AS revenue FROM order_record GROUP BY order_id),
l AS (SELECT order_id, SUM(sales) AS line_sales, COUNT(*) AS lines FROM purchase_record GROUP BY order_id)
SELECT COALESCE(o.order_id, l.order_id) AS order_id,
       CAST(o.revenue AS DECIMAL(18,2)) AS revenue,
       CAST(COALESCE(l.line_sales, 0) AS DECIMAL(28,2)) AS line_sales,
       CAST(COALESCE(l.lines, 0) AS BIGINT) AS lines,
       CAST(o.revenue - COALESCE(l.line_sales, 0) AS DECIMAL(29,2)) AS difference
FROM o FULL OUTER JOIN l ON o.order_id = l.order_id
