-- Members with the most first-year points.
WITH first_year AS (
  SELECT p.userid, CAST((sum(pr.price) // 10) * 5 AS BIGINT) AS points
  FROM gold_members g
  JOIN purchases p
    ON p.userid = g.userid
   AND p.created_date BETWEEN g.gold_signup_date AND CAST(g.gold_signup_date + INTERVAL 1 YEAR AS DATE)
  JOIN products pr ON p.product_id = pr.product_id
  GROUP BY p.userid
)
SELECT * FROM first_year WHERE points = (SELECT max(points) FROM first_year)
