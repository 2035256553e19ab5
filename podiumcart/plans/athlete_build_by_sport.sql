WITH heights AS (
  SELECT games, sport, sex, median(v) AS m FROM (
    SELECT DISTINCT games, sport, sex, id, CAST(height AS DOUBLE) AS v FROM athlete_events
    WHERE regexp_full_match(height, '[0-9]+(\.[0-9]+)?')) GROUP BY ALL),
weights AS (
  SELECT games, sport, sex, median(v) AS m FROM (
    SELECT DISTINCT games, sport, sex, id, CAST(weight AS DOUBLE) AS v FROM athlete_events
    WHERE regexp_full_match(weight, '[0-9]+(\.[0-9]+)?')) GROUP BY ALL),
everyone AS (
  SELECT games, sport, sex, count(DISTINCT id) AS athletes FROM athlete_events GROUP BY ALL)
SELECT e.games, e.sport, e.sex, athletes, h.m AS median_height, w.m AS median_weight
FROM everyone e
LEFT JOIN heights h ON h.games = e.games AND h.sport = e.sport AND h.sex = e.sex
LEFT JOIN weights w ON w.games = e.games AND w.sport = e.sport AND w.sex = e.sex
