-- Sports present at every edition whose label contains 'summer', ignoring case.
WITH kept AS (
  SELECT sport, games FROM athlete_events WHERE lower(games) LIKE '%summer%'
)
SELECT sport, count(DISTINCT games) AS total_summer_games
FROM kept
GROUP BY sport
HAVING count(DISTINCT games) = (SELECT count(DISTINCT games) FROM kept)
ORDER BY sport
