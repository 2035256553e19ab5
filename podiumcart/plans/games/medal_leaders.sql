-- Per edition, the regions with most medals of each colour, in every combination.
WITH medals AS (SELECT games, region, lower(medal) AS colour FROM athlete_events JOIN noc_regions USING (noc)
                WHERE lower(medal) IN ('gold', 'silver', 'bronze')),
counted AS (SELECT games, colour, region, count(*) AS n
            FROM (SELECT games, region, colour FROM medals)
            GROUP BY games, colour, region),
leaders AS (SELECT games, colour, concat(region, ' - ', n) AS label FROM counted
            QUALIFY n = max(n) OVER (PARTITION BY games, colour)),
lists AS (SELECT games, list(label) FILTER (colour = 'gold') AS gold,
                 list(label) FILTER (colour = 'silver') AS silver,
                 list(label) FILTER (colour = 'bronze') AS bronze
          FROM leaders GROUP BY games)
SELECT games, gold, silver, unnest(bronze) AS bronze
FROM (SELECT games, gold, unnest(silver) AS silver, bronze FROM (SELECT games, unnest(gold) AS gold, silver, bronze FROM lists))
ORDER BY games
