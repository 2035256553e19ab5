-- Entry rows (repeats included) breaking each value rule the analyses assume.
SELECT 'sex' AS "check", count(*) FILTER (WHERE sex IS NULL OR sex NOT IN ('M', 'F')) AS failing_rows
FROM athlete_events
UNION ALL
SELECT 'medal', count(*) FILTER (WHERE medal IS NULL OR medal NOT IN ('Gold', 'Silver', 'Bronze', 'NA'))
FROM athlete_events
UNION ALL
SELECT 'age', count(*) FILTER (WHERE age IS NULL OR NOT (age = 'NA' OR regexp_full_match(age, '[0-9]+')))
FROM athlete_events
UNION ALL
SELECT 'games', count(*) FILTER (WHERE games IS DISTINCT FROM CAST(year AS VARCHAR) || ' ' || season)
FROM athlete_events
UNION ALL
SELECT 'noc_unlisted', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM noc_regions r WHERE r.noc = e.noc))
FROM athlete_events e
UNION ALL
SELECT 'repeated', (SELECT count(*) FROM athlete_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM athlete_events))
