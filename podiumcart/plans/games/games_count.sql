-- Distinct editions over all entries.
SELECT count(DISTINCT games) AS total_games
FROM athlete_events
