-- Runs of purchase days at most 7 days apart, over purchases that arrived within their day's limit.
WITH days AS (SELECT userid, created_date, count(*) AS n FROM purchases
              WHERE userid IS NOT NULL AND created_date IS NOT NULL AND recorded_at < CAST(created_date + INTERVAL 4 DAY AS TIMESTAMP)
              GROUP BY userid, created_date),
marked AS (SELECT *, coalesce(created_date - lag(created_date) OVER w > 7, true) AS fresh FROM days WINDOW w AS (PARTITION BY userid ORDER BY created_date)),
numbered AS (SELECT *, sum(CASE WHEN fresh THEN 1 ELSE 0 END) OVER (PARTITION BY userid ORDER BY created_date) AS visit FROM marked)
SELECT userid, min(created_date) AS first_date, max(created_date) AS last_date, CAST(sum(n) AS BIGINT) AS purchases FROM numbered GROUP BY userid, visit
