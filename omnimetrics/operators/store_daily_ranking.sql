-- Each store's daily revenue and its dense rank among the stores that day.
WITH daily AS ({{store_revenue}})
SELECT date, store_id, revenue,
       CAST(DENSE_RANK() OVER (PARTITION BY date ORDER BY revenue DESC) AS INTEGER) AS rank
FROM daily
