-- Per calendar month and stored tier name, purchases of listed products and their spend.
SELECT CAST(date_trunc('month', p.created_date) AS DATE) AS month, pr.product_name,
       count(*) AS purchases, CAST(sum(pr.price) AS BIGINT) AS spend
FROM purchases p JOIN products pr ON p.product_id = pr.product_id
WHERE p.created_date IS NOT NULL
GROUP BY 1, 2
ORDER BY month, purchases DESC
