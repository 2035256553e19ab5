-- Distinct committee codes per edition.
SELECT games, count(DISTINCT noc) AS total_nations
FROM athlete_events
GROUP BY games
ORDER BY games
