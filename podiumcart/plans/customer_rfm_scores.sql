WITH prices AS (SELECT product_id, sum(price) AS price FROM products GROUP BY product_id),
customers AS (
  SELECT userid, max(created_date) AS last_date, count(*) AS purchases, coalesce(sum(price), 0)::BIGINT AS spend
  FROM purchases LEFT JOIN prices USING (product_id)
  WHERE userid IS NOT NULL GROUP BY userid HAVING max(created_date) IS NOT NULL)
SELECT userid, last_date, purchases, spend,
       (1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS monetary_score
FROM customers
