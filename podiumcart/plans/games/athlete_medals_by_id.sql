-- Medal rows per athlete id, name and region; unlisted codes under a null region.
SELECT e.id, e.name, r.region AS nation,
       count(*) FILTER (WHERE lower(e.medal) = 'gold') AS gold_medals,
       count(*) FILTER (WHERE lower(e.medal) = 'silver') AS silver_medals,
       count(*) FILTER (WHERE lower(e.medal) = 'bronze') AS bronze_medals,
       count(*) AS total_medals
FROM athlete_events e LEFT JOIN noc_regions r ON e.noc = r.noc
WHERE lower(e.medal) IN ('gold', 'silver', 'bronze')
GROUP BY e.id, e.name, r.region
ORDER BY total_medals DESC, gold_medals DESC
