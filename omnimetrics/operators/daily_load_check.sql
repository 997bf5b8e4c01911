-- Each site's orders per day beside the median of the same weekday in the eight weeks before.
WITH daily AS (
    SELECT website_name, date, COUNT(*) AS orders FROM order_record WHERE website_name IS NOT NULL GROUP BY ALL
), days AS (
    SELECT website_name, MIN(date) AS first_day FROM daily GROUP BY 1
), span AS (
    SELECT website_name, first_day, CAST(UNNEST(generate_series(first_day, (SELECT MAX(date) FROM daily), INTERVAL 1 DAY)) AS DATE) AS date
    FROM days
), counted AS (
    SELECT s.website_name, s.first_day, s.date, w.week, COALESCE(d.orders, 0) AS orders
    FROM span s CROSS JOIN (SELECT UNNEST(range(0, 9)) AS week) w
    LEFT JOIN daily d ON d.website_name = s.website_name AND d.date = s.date - CAST(7 * w.week AS INTEGER)
), medians AS (
    SELECT date, website_name, MAX(orders) FILTER (week = 0) AS orders,
           CASE WHEN date - 56 >= MIN(first_day) THEN MEDIAN(orders) FILTER (week > 0) END AS usual
    FROM counted GROUP BY date, website_name HAVING SUM(orders) > 0
)
SELECT date, website_name, orders, CAST(usual AS DOUBLE) AS usual,
       COALESCE(orders < 0.5 * usual OR orders > 2 * usual, FALSE) AS unusual
FROM medians
