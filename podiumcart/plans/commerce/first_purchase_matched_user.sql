-- Each customer's own purchases on their first date.
WITH first_dates AS (
  SELECT userid, min(created_date) AS first_date
  FROM purchases
  GROUP BY userid
  HAVING min(created_date) IS NOT NULL
)
SELECT f.userid, f.first_date, p.product_id
FROM first_dates f JOIN purchases p ON p.userid = f.userid AND p.created_date = f.first_date
