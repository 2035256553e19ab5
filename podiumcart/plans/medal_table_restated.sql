WITH corrected AS (
  SELECT * FROM athlete_events a WHERE NOT EXISTS (
    SELECT 1 FROM athlete_events_redelivery r WHERE r.id = a.id AND r.games = a.games AND r.event = a.event)
  UNION ALL
  SELECT DISTINCT * FROM athlete_events_redelivery),
counted AS (
  SELECT region, lower(medal) AS colour, 1 AS after, 0 AS before FROM corrected JOIN noc_regions USING (noc)
  UNION ALL
  SELECT region, lower(medal), 0, 1 FROM athlete_events JOIN noc_regions USING (noc))
SELECT region AS nation,
       coalesce(sum(after) FILTER (WHERE colour = 'gold'), 0)::BIGINT AS gold_medals,
       coalesce(sum(after) FILTER (WHERE colour = 'silver'), 0)::BIGINT AS silver_medals,
       coalesce(sum(after) FILTER (WHERE colour = 'bronze'), 0)::BIGINT AS bronze_medals,
       coalesce(sum(after - before) FILTER (WHERE colour = 'gold'), 0)::BIGINT AS gold_change,
       coalesce(sum(after - before) FILTER (WHERE colour = 'silver'), 0)::BIGINT AS silver_change,
       coalesce(sum(after - before) FILTER (WHERE colour = 'bronze'), 0)::BIGINT AS bronze_change
FROM counted GROUP BY region
