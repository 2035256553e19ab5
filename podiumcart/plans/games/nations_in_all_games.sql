-- Regions whose paired entries cover every edition of the unpaired entries.
WITH universe AS (
  SELECT count(DISTINCT games) AS n FROM athlete_events
),
per_region AS (
  SELECT r.region, count(DISTINCT e.games) AS n
  FROM athlete_events e JOIN noc_regions r ON e.noc = r.noc
  GROUP BY r.region
)
SELECT p.n AS total_games, p.region AS nations
FROM per_region p JOIN universe u ON p.n = u.n
ORDER BY nations NULLS FIRST
