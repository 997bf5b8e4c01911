-- Rows and money that each revenue and sales table should cover, and what it leaves out.
WITH o AS (
    SELECT r.*, TRY_CAST(split_part(time, ':', 1) AS INTEGER) AS hour,
           COALESCE(r.is_member, FALSE) AS member, COALESCE(r.website_name = '0', FALSE) AS store,
           m.gender, m.city AS own_city, m.region AS own_region
    FROM order_record r LEFT JOIN (SELECT * FROM member_info WHERE is_member) m USING (member_id)
), l AS (
    SELECT p.sales, p.product_id, c.brand_id, c.category_id, c.business_id
    FROM purchase_record p LEFT JOIN product_info c USING (product_id)
), scoped AS (
    SELECT 'revenue_overview' AS table_name, revenue AS amount, website_name IS NOT NULL AND is_member IS NOT NULL AS counted FROM o
    UNION ALL SELECT 'hourly_revenue', revenue, website_name IS NOT NULL AND hour IS NOT NULL FROM o WHERE member
    UNION ALL SELECT 'member_revenue_info', revenue, gender IS NOT NULL FROM o WHERE member
    UNION ALL SELECT 'region_revenue_shipping', revenue, city IS NOT NULL AND region IS NOT NULL FROM o WHERE member
    UNION ALL SELECT 'region_revenue_member', revenue, own_city IS NOT NULL AND own_region IS NOT NULL FROM o WHERE member
    UNION ALL SELECT 'store_revenue', revenue, source IS NOT NULL FROM o WHERE store
    UNION ALL SELECT 'hourly_revenue_store', revenue, hour IS NOT NULL FROM o WHERE store
    UNION ALL SELECT 'source_revenue', revenue, CASE WHEN store THEN is_member IS NOT NULL ELSE source IS NOT NULL END
              FROM o WHERE store OR member
    UNION ALL SELECT 'product_sales', sales, product_id IS NOT NULL FROM l
    UNION ALL SELECT 'brand_sales', sales, brand_id IS NOT NULL FROM l
    UNION ALL SELECT 'category_sales', sales, category_id IS NOT NULL FROM l
    UNION ALL SELECT 'business_sales', sales, business_id IS NOT NULL FROM l
)
SELECT table_name, COUNT(*) AS source_rows, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount,
       COUNT(*) FILTER (NOT counted) AS rows_left_out,
       CAST(COALESCE(SUM(amount) FILTER (NOT counted), 0) AS DECIMAL(28,2)) AS amount_left_out
FROM scoped GROUP BY table_name
