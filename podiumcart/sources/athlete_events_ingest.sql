-- Rows written per games table: every delivered row, verbatim.
SELECT 'athlete_events' AS table_name, count(*) AS row_count FROM athlete_events
UNION ALL
SELECT 'noc_regions', count(*) FROM noc_regions
