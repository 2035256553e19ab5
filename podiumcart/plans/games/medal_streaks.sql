-- Per region, sport and season, the longest run of consecutive editions with a medal row.
WITH editions AS (
  SELECT season, year, dense_rank() OVER (PARTITION BY season ORDER BY year) AS k
  FROM (SELECT DISTINCT season, year FROM athlete_events)
),
won AS (
  SELECT DISTINCT r.region, e.sport, e.season, e.year
  FROM athlete_events e JOIN noc_regions r ON e.noc = r.noc
  WHERE lower(e.medal) IN ('gold', 'silver', 'bronze')
),
islands AS (
  SELECT w.region, w.sport, w.season,
         x.k - row_number() OVER (PARTITION BY w.region, w.sport, w.season ORDER BY x.k) AS island
  FROM won w JOIN editions x ON w.season = x.season AND w.year = x.year
),
runs AS (
  SELECT region, sport, season, island, count(*) AS len FROM islands GROUP BY region, sport, season, island
)
SELECT region AS nation, sport, season, max(len) AS longest_streak
FROM runs
GROUP BY region, sport, season
ORDER BY longest_streak DESC, nation, sport, season
