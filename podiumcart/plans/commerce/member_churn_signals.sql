-- Per gold member, purchase days, last purchase day, days since it and the median day gap.
WITH members AS (
  SELECT DISTINCT userid FROM gold_members WHERE userid IS NOT NULL
),
feed_end AS (
  SELECT max(created_date) AS d FROM purchases
),
days AS (
  SELECT DISTINCT p.userid, p.created_date
  FROM purchases p JOIN members m ON p.userid = m.userid
  WHERE p.created_date IS NOT NULL
),
gaps AS (
  SELECT userid, created_date,
         created_date - lag(created_date) OVER (PARTITION BY userid ORDER BY created_date) AS gap
  FROM days
),
per_member AS (
  SELECT userid, count(*) AS purchase_days, max(created_date) AS last_day, median(gap) AS median_gap_days
  FROM gaps GROUP BY userid
)
SELECT m.userid, coalesce(p.purchase_days, 0) AS purchase_days, p.last_day,
       CAST((SELECT d FROM feed_end) - p.last_day AS BIGINT) AS days_since_last,
       CAST(p.median_gap_days AS DOUBLE) AS median_gap_days
FROM members m LEFT JOIN per_member p ON p.userid = m.userid
