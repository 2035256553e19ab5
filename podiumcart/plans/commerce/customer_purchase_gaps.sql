-- Per customer, distinct purchase days, first and last day, and the longest gap between them.
WITH days AS (
  SELECT DISTINCT userid, created_date
  FROM purchases
  WHERE userid IS NOT NULL AND created_date IS NOT NULL
),
gaps AS (
  SELECT userid, created_date,
         created_date - lag(created_date) OVER (PARTITION BY userid ORDER BY created_date) AS gap
  FROM days
)
SELECT userid, count(*) AS purchase_days, min(created_date) AS first_day, max(created_date) AS last_day,
       CAST(max(gap) AS BIGINT) AS longest_gap_days
FROM gaps
GROUP BY userid
