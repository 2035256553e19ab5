-- Every level aggregated by itself from the medal rows.
WITH m AS (SELECT games, sport, region AS nation, id FROM athlete_events JOIN noc_regions USING (noc)
           WHERE lower(medal) IN ('gold', 'silver', 'bronze'))
SELECT 'games,sport,nation' AS level, games, sport, nation, count(*) AS medals, count(DISTINCT id) AS medalists FROM m GROUP BY games, sport, nation
UNION ALL SELECT 'games,sport', games, sport, NULL, count(*), count(DISTINCT id) FROM m GROUP BY games, sport
UNION ALL SELECT 'games,nation', games, NULL, nation, count(*), count(DISTINCT id) FROM m GROUP BY games, nation
UNION ALL SELECT 'sport,nation', NULL, sport, nation, count(*), count(DISTINCT id) FROM m GROUP BY sport, nation
UNION ALL SELECT 'games', games, NULL, NULL, count(*), count(DISTINCT id) FROM m GROUP BY games
UNION ALL SELECT 'sport', NULL, sport, NULL, count(*), count(DISTINCT id) FROM m GROUP BY sport
UNION ALL SELECT 'nation', NULL, NULL, nation, count(*), count(DISTINCT id) FROM m GROUP BY nation
UNION ALL SELECT 'all', NULL, NULL, NULL, count(*), count(DISTINCT id) FROM m
