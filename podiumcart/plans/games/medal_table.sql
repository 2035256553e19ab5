-- Colour counts per region over paired entries.
SELECT r.region AS nation,
       count(*) FILTER (WHERE lower(e.medal) = 'gold') AS gold_medals,
       count(*) FILTER (WHERE lower(e.medal) = 'silver') AS silver_medals,
       count(*) FILTER (WHERE lower(e.medal) = 'bronze') AS bronze_medals
FROM athlete_events e JOIN noc_regions r ON e.noc = r.noc
GROUP BY r.region
ORDER BY gold_medals DESC, silver_medals DESC, bronze_medals DESC
