-- Medal rows of team 'Verlandia' in 'Hockey' per edition, ignoring case.
SELECT e.team, e.sport, e.games, count(*) AS total_medals
FROM athlete_events e
WHERE lower(e.medal) IN ('gold', 'silver', 'bronze') AND lower(e.team) = 'verlandia' AND lower(e.sport) = 'hockey'
GROUP BY e.team, e.sport, e.games
ORDER BY total_medals DESC
