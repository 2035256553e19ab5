WITH prices AS (SELECT DISTINCT * FROM product_prices),
bought AS (
  SELECT userid, created_date, product_id, row_number() OVER () AS n
  FROM purchases WHERE userid IS NOT NULL AND created_date IS NOT NULL),
priced AS (
  SELECT b.userid, b.created_date, b.product_id, p.price
  FROM bought b ASOF LEFT JOIN prices p ON p.product_id = b.product_id AND p.valid_from <= b.created_date),
earned AS (
  SELECT userid, date_trunc('month', created_date)::DATE AS month, price,
         CASE WHEN EXISTS (SELECT 1 FROM products q WHERE q.product_id = r.product_id AND lower(product_name) IN ('p1', 'p3'))
              THEN price // 5
              WHEN EXISTS (SELECT 1 FROM products q WHERE q.product_id = r.product_id AND lower(product_name) = 'p2')
              THEN price // 10 * 5 END AS points
  FROM priced r),
months AS (
  SELECT userid, month, count(*) AS purchases, count(*) FILTER (WHERE price IS NULL) AS unpriced,
         coalesce(sum(price), 0)::BIGINT AS spend, coalesce(sum(points), 0)::BIGINT AS points
  FROM earned GROUP BY userid, month)
SELECT *, (sum(points) OVER (PARTITION BY userid ORDER BY month))::BIGINT AS points_balance FROM months
