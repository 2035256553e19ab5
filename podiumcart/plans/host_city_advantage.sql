WITH entries AS (
  SELECT games, region, lower(medal) IN ('gold', 'silver', 'bronze') AS won
  FROM athlete_events JOIN noc_regions USING (noc)),
hosts AS (
  SELECT DISTINCT games, h.region FROM athlete_events a JOIN host_cities h ON h.city = a.city WHERE h.region IS NOT NULL)
SELECT h.games, h.region AS nation,
       count(*) FILTER (WHERE e.games = h.games AND won) AS host_medals,
       count(DISTINCT e.games) FILTER (WHERE e.games <> h.games) AS other_games,
       CASE WHEN count(*) FILTER (WHERE e.games <> h.games) > 0
            THEN count(*) FILTER (WHERE e.games <> h.games AND won)::DOUBLE / count(DISTINCT e.games) FILTER (WHERE e.games <> h.games)
       END AS avg_other_medals
FROM hosts h LEFT JOIN entries e ON e.region = h.region
GROUP BY h.games, h.region
