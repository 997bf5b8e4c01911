-- Support, confidence and lift of every co-purchased product pair over all history.
WITH items AS (
    SELECT DISTINCT date, website_name IS DISTINCT FROM '0' AS is_online, order_id, product_id AS item
    FROM purchase_record WHERE product_id IS NOT NULL
),
n AS (SELECT COUNT(*) AS baskets FROM (SELECT DISTINCT date, is_online, order_id FROM items)),
counts AS (SELECT item, COUNT(*) AS baskets FROM items GROUP BY item),
pairs AS (
    SELECT a.item AS product_1, b.item AS product_2, COUNT(*) AS pair_orders
    FROM items a JOIN items b
      ON a.date = b.date AND a.is_online = b.is_online AND a.order_id = b.order_id AND a.item < b.item
    GROUP BY 1, 2
)
SELECT p.product_1, p.product_2, p.pair_orders, c1.baskets AS count_1, c2.baskets AS count_2,
       p.pair_orders / CAST(n.baskets AS DOUBLE) AS support,
       p.pair_orders / CAST(c1.baskets AS DOUBLE) AS confidence,
       p.pair_orders * CAST(n.baskets AS DOUBLE) / (c1.baskets * c2.baskets) AS lift
FROM pairs p JOIN counts c1 ON p.product_1 = c1.item JOIN counts c2 ON p.product_2 = c2.item, n
