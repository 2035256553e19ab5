-- All pairs of purchases of one product by one customer that are 1 to 30 days apart.
WITH p AS (SELECT userid, product_id, created_date FROM purchases WHERE recorded_at < CAST(created_date + INTERVAL 4 DAY AS TIMESTAMP))
SELECT a.userid, a.product_id, a.created_date AS first_date, b.created_date AS repeat_date
FROM p a JOIN p b ON a.userid = b.userid AND a.product_id = b.product_id AND b.created_date BETWEEN a.created_date + 1 AND a.created_date + 30
