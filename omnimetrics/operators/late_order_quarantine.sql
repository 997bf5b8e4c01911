-- Order rows loaded more than one day after their order day.
SELECT order_id, date, website_name, updated_at,
       CAST(CAST(updated_at AS DATE) - date AS INTEGER) AS lateness_days
FROM order_record
WHERE CAST(updated_at AS DATE) - date > 1
