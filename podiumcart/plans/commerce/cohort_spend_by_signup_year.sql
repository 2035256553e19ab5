-- Per sign-up year, buyers and spend in each of the first three years after the sign-up day.
WITH accounts AS (
  SELECT userid, signup_date, CAST(year(signup_date) AS INTEGER) AS signup_year FROM app_users
),
sizes AS (
  SELECT signup_year, count(*) AS cohort_size FROM accounts GROUP BY signup_year
),
paired AS (
  SELECT a.signup_year, a.userid, a.signup_date, p.created_date, pr.price,
         year(p.created_date) - year(a.signup_date) AS whole
  FROM accounts a
  JOIN purchases p ON p.userid = a.userid AND p.created_date IS NOT NULL
  JOIN products pr ON pr.product_id = p.product_id
),
placed AS (
  SELECT *, CAST(CASE WHEN CAST(signup_date + to_years(CAST(whole AS INTEGER)) AS DATE) <= created_date
                      THEN whole ELSE whole - 1 END + 1 AS INTEGER) AS year_after
  FROM paired
)
SELECT p.signup_year, p.year_after, count(DISTINCT p.userid) AS customers, CAST(sum(p.price) AS BIGINT) AS spend,
       s.cohort_size
FROM placed p JOIN sizes s ON s.signup_year = p.signup_year
WHERE p.year_after BETWEEN 1 AND 3
GROUP BY p.signup_year, p.year_after, s.cohort_size
ORDER BY p.signup_year, p.year_after
