-- Sports with the most medal rows for code 'VRL', ignoring case; ties kept.
WITH per_sport AS (
  SELECT e.sport, count(*) AS total_medals
  FROM athlete_events e
  WHERE lower(e.medal) IN ('gold', 'silver', 'bronze') AND lower(e.noc) = 'vrl'
  GROUP BY e.sport
)
SELECT sport, total_medals
FROM per_sport
WHERE total_medals = (SELECT max(total_medals) FROM per_sport)
