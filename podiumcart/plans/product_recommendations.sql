-- The five best products per customer, by shares summed over every pair of products.
WITH bought AS (SELECT DISTINCT userid, product_id FROM purchases
                WHERE userid IS NOT NULL AND product_id IN (SELECT product_id FROM products)),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
shares AS (SELECT q.product_id AS q, p.product_id AS p, 1000000 * count(*) // any_value(b.n) AS share
           FROM bought q JOIN bought p ON q.userid = p.userid AND q.product_id <> p.product_id
           JOIN buyers b ON b.product_id = q.product_id GROUP BY q.product_id, p.product_id),
scores AS (SELECT b.userid, s.p AS product_id, CAST(sum(s.share) AS BIGINT) AS score
           FROM bought b JOIN shares s ON s.q = b.product_id GROUP BY b.userid, s.p),
fresh AS (SELECT * FROM scores s ANTI JOIN bought b ON s.userid = b.userid AND s.product_id = b.product_id WHERE score > 0)
SELECT * FROM (SELECT userid, product_id, score, row_number() OVER (PARTITION BY userid ORDER BY score DESC, product_id) AS rank FROM fresh)
WHERE rank <= 5
