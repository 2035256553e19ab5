SELECT * FROM athlete_events a
WHERE NOT EXISTS (SELECT 1 FROM athlete_events_redelivery r WHERE r.id = a.id AND r.games = a.games AND r.event = a.event)
UNION ALL
SELECT DISTINCT * FROM athlete_events_redelivery
