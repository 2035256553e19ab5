-- Each region's share of an edition's medal rows in basis points, rounded half up.
WITH counts AS (
  SELECT e.games, r.region AS nation, count(*) AS medal_rows
  FROM athlete_events e JOIN noc_regions r ON e.noc = r.noc
  WHERE lower(e.medal) IN ('gold', 'silver', 'bronze')
  GROUP BY e.games, r.region
),
totals AS (
  SELECT *, sum(medal_rows) OVER (PARTITION BY games) AS edition FROM counts
)
SELECT games, nation, medal_rows, CAST((medal_rows * 20000 + edition) // (edition * 2) AS BIGINT) AS share_bp
FROM totals
ORDER BY games, medal_rows DESC
