-- Distinct sports per edition, most first.
SELECT games, count(DISTINCT sport) AS total_sports
FROM athlete_events
GROUP BY games
ORDER BY total_sports DESC
