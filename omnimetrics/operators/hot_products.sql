-- The top fifth of products sold in the trailing year, ties to the lower id.
WITH periods AS ({{product_periods}}),
ranked AS (
    SELECT product_id, sales,
           CAST(ROW_NUMBER() OVER (ORDER BY sales DESC, product_id) AS INTEGER) AS rank,
           COUNT(*) OVER () AS n
    FROM periods
)
SELECT product_id, sales, rank FROM ranked WHERE rank <= n // 5
