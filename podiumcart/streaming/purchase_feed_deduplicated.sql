SELECT DISTINCT userid, created_date, product_id, recorded_at FROM purchases
