-- Order lines with brand, category and business from the catalog.
SELECT l.order_id, l.date, l.website_name, l.member_id, l.product_id, l.sales,
       p.brand_id, p.category_id, p.business_id
FROM purchase_record l
LEFT JOIN product_info p ON l.product_id = p.product_id
