-- Gold entries whose text age is the greatest in code-point order.
WITH kept AS (
  SELECT * FROM athlete_events
  WHERE lower(medal) = 'gold' AND age IS NOT NULL AND lower(age) <> 'na'
)
SELECT *, CAST(1 AS BIGINT) AS rn
FROM kept
WHERE age = (SELECT max(age) FROM kept)
