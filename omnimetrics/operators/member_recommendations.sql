-- For each buyer, the ten catalog products most similar to one they own, and that product.
WITH items AS (
    SELECT DISTINCT date, COALESCE(website_name <> '0', TRUE) AS is_online, order_id, product_id
    FROM purchase_record WHERE product_id IS NOT NULL
), counts AS (
    SELECT product_id, COUNT(*) AS n FROM items GROUP BY ALL
), pairs AS (
    SELECT a.product_id, b.product_id AS other, COUNT(*) AS n
    FROM items a JOIN items b USING (date, is_online, order_id)
    WHERE a.product_id <> b.product_id
    GROUP BY ALL HAVING COUNT(*) >= 2
), alike AS (
    SELECT p.product_id, p.other, p.n / (a.n + b.n - p.n) AS similarity
    FROM pairs p JOIN counts a ON a.product_id = p.product_id JOIN counts b ON b.product_id = p.other
), owned AS (
    SELECT DISTINCT member_id, product_id FROM purchase_record
    WHERE member_id IS NOT NULL AND product_id IS NOT NULL
), candidates AS (
    SELECT o.member_id, s.other AS product_id, s.similarity AS score, o.product_id AS because_of
    FROM owned o JOIN alike s USING (product_id)
    WHERE s.other IN (SELECT product_id FROM product_info)
      AND NOT EXISTS (SELECT 1 FROM owned x WHERE x.member_id = o.member_id AND x.product_id = s.other)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY o.member_id, s.other ORDER BY s.similarity DESC, o.product_id) = 1
)
SELECT member_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY member_id ORDER BY score DESC, product_id) AS INTEGER) AS rank,
       product_id, score, because_of
FROM candidates QUALIFY rank <= 10
