-- Purchases per day that reached the feed before midnight UTC starting the fourth day after
-- the purchase day, and the rest.
SELECT created_date,
       count(*) FILTER (WHERE recorded_at < CAST(created_date + INTERVAL 4 DAY AS TIMESTAMP)) AS purchases,
       count(*) FILTER (WHERE recorded_at IS NULL
                           OR NOT (recorded_at < CAST(created_date + INTERVAL 4 DAY AS TIMESTAMP))) AS late_dropped
FROM purchases
WHERE created_date IS NOT NULL
GROUP BY created_date
