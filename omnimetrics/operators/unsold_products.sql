-- Catalog products without a line in the trailing year.
WITH periods AS ({{product_periods}})
SELECT product_id FROM product_info WHERE product_id NOT IN (SELECT product_id FROM periods)
