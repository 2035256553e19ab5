-- Purchases of the most bought product(s) per buyer.
WITH c AS (
  SELECT product_id, count(*) AS n FROM purchases WHERE product_id IS NOT NULL GROUP BY product_id
),
top AS (
  SELECT product_id FROM c WHERE n = (SELECT max(n) FROM c)
)
SELECT p.product_id, p.userid, count(*) AS count_purchase
FROM purchases p JOIN top t ON p.product_id = t.product_id
GROUP BY p.product_id, p.userid
