-- Per sign-up year and purchase year, customers of the cohort with a dated purchase that year.
WITH cohorts AS (
  SELECT userid, CAST(year(signup_date) AS INTEGER) AS signup_year FROM app_users
),
sizes AS (
  SELECT signup_year, count(*) AS cohort_size FROM cohorts GROUP BY signup_year
),
active AS (
  SELECT DISTINCT userid, CAST(year(created_date) AS INTEGER) AS purchase_year
  FROM purchases WHERE userid IS NOT NULL AND created_date IS NOT NULL
)
SELECT c.signup_year, a.purchase_year, count(*) AS customers, s.cohort_size
FROM cohorts c
JOIN active a ON a.userid = c.userid
JOIN sizes s ON s.signup_year = c.signup_year
GROUP BY c.signup_year, a.purchase_year, s.cohort_size
ORDER BY c.signup_year, a.purchase_year
