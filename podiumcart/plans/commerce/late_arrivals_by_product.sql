-- Per product id, judged purchases and those reaching the feed on or after the fourth day.
SELECT product_id, count(*) AS purchases,
       count(*) FILTER (WHERE recorded_at >= CAST(created_date + INTERVAL 4 DAY AS TIMESTAMP)) AS late_arrivals
FROM purchases
WHERE created_date IS NOT NULL AND recorded_at IS NOT NULL
GROUP BY product_id
ORDER BY late_arrivals DESC
