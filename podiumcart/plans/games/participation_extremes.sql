-- Years whose count of distinct codes is the largest or the smallest.
WITH per_year AS (
  SELECT year, count(DISTINCT noc) AS total_countries
  FROM athlete_events
  GROUP BY year
)
SELECT year, total_countries
FROM per_year
WHERE total_countries = (SELECT max(total_countries) FROM per_year)
   OR total_countries = (SELECT min(total_countries) FROM per_year)
ORDER BY total_countries DESC
