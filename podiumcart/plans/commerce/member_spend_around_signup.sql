-- Per member, purchases and spend in the year before joining and from joining through the anniversary.
SELECT p.userid,
       count(*) FILTER (WHERE p.created_date < g.gold_signup_date) AS purchases_before,
       CAST(sum(pr.price) FILTER (WHERE p.created_date < g.gold_signup_date) AS BIGINT) AS spend_before,
       count(*) FILTER (WHERE p.created_date >= g.gold_signup_date) AS purchases_after,
       CAST(sum(pr.price) FILTER (WHERE p.created_date >= g.gold_signup_date) AS BIGINT) AS spend_after
FROM gold_members g
JOIN purchases p
  ON p.userid = g.userid
 AND p.created_date BETWEEN CAST(g.gold_signup_date - INTERVAL 1 YEAR AS DATE)
                        AND CAST(g.gold_signup_date + INTERVAL 1 YEAR AS DATE)
JOIN products pr ON p.product_id = pr.product_id
GROUP BY p.userid
