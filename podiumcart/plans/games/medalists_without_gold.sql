-- Edition-region pairs with no gold but some silver and some bronze.
WITH t AS (
  SELECT e.games, r.region AS nation,
         count(*) FILTER (WHERE lower(e.medal) = 'gold') AS gold_medals,
       count(*) FILTER (WHERE lower(e.medal) = 'silver') AS silver_medals,
       count(*) FILTER (WHERE lower(e.medal) = 'bronze') AS bronze_medals
  FROM athlete_events e JOIN noc_regions r ON e.noc = r.noc
  GROUP BY e.games, r.region
)
SELECT * FROM t
WHERE gold_medals = 0 AND silver_medals > 0 AND bronze_medals > 0
ORDER BY games, silver_medals DESC, bronze_medals DESC
