-- Sales of each product over the year ending on the latest day with sales.
WITH periods AS ({{product_periods}})
SELECT product_id, sales FROM periods
