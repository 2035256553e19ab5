-- Regions with one of the five largest distinct medal totals; unlisted codes pool under null.
WITH totals AS (
  SELECT r.region AS nation, count(*) AS total_medals
  FROM athlete_events e LEFT JOIN noc_regions r ON e.noc = r.noc
  WHERE lower(e.medal) IN ('gold', 'silver', 'bronze')
  GROUP BY r.region
)
SELECT nation, total_medals
FROM (SELECT *, dense_rank() OVER (ORDER BY total_medals DESC) AS rk FROM totals)
WHERE rk <= 5
