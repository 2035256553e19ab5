-- Distinct (year, city, season) triples, by year.
SELECT DISTINCT year, city, season
FROM athlete_events
ORDER BY year
