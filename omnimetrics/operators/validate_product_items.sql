-- The distinct product dimensions.
SELECT DISTINCT item FROM product_item
