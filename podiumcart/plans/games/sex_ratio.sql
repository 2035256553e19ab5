-- Males per female over distinct (name, sex) pairs, rounded half up to hundredths
-- with integer arithmetic so the result does not depend on floating point.
WITH pairs AS (
  SELECT DISTINCT name, sex FROM athlete_events
),
c AS (
  SELECT CAST(count(*) FILTER (WHERE lower(sex) = 'm') AS BIGINT) AS m,
         CAST(count(*) FILTER (WHERE lower(sex) = 'f') AS BIGINT) AS f
  FROM pairs
),
h AS (
  SELECT (200 * m + f) // (2 * f) AS hundredths FROM c
)
SELECT '1:' || CAST(hundredths // 100 AS VARCHAR) || '.' || lpad(CAST(hundredths % 100 AS VARCHAR), 2, '0') AS ratio
FROM h
