-- Per sport and edition, the leading region's share of the medal rows in basis points.
WITH per_region AS (
  SELECT e.sport, e.games, r.region, count(*) AS n
  FROM athlete_events e JOIN noc_regions r ON e.noc = r.noc
  WHERE lower(e.medal) IN ('gold', 'silver', 'bronze')
  GROUP BY e.sport, e.games, r.region
),
per_event AS (
  SELECT sport, games, CAST(sum(n) AS BIGINT) AS medal_rows, max(n) AS leader_rows
  FROM per_region
  GROUP BY sport, games
)
SELECT sport, games, medal_rows, leader_rows,
       CAST((leader_rows * 20000 + medal_rows) // (medal_rows * 2) AS BIGINT) AS leader_share_bp
FROM per_event
ORDER BY leader_share_bp DESC, sport, games
