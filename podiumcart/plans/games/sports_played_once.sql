-- Sports found in exactly one distinct (games, sport) pair.
WITH pairs AS (
  SELECT DISTINCT games, sport FROM athlete_events WHERE sport IS NOT NULL
),
once AS (
  SELECT sport FROM pairs GROUP BY sport HAVING count(*) = 1
)
SELECT p.games, p.sport, CAST(1 AS BIGINT) AS no_of_games
FROM pairs p JOIN once o ON p.sport = o.sport
ORDER BY p.sport
