-- (name, region) groups with one of the five largest distinct medal totals.
WITH totals AS (
  SELECT e.name, r.region AS nation, count(*) AS total_medals
  FROM athlete_events e LEFT JOIN noc_regions r ON e.noc = r.noc
  WHERE lower(e.medal) IN ('gold', 'silver', 'bronze')
  GROUP BY e.name, r.region
)
SELECT name, nation, total_medals
FROM (SELECT *, dense_rank() OVER (ORDER BY total_medals DESC) AS rk FROM totals)
WHERE rk <= 5
