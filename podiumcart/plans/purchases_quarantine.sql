-- Every purchase row with the first failing check, or null when all pass.
SELECT p.userid, p.created_date, p.product_id, p.recorded_at,
       CASE WHEN p.userid IS NULL THEN 'null_userid'
            WHEN p.created_date IS NULL THEN 'null_created_date'
            WHEN p.product_id IS NULL THEN 'null_product_id'
            WHEN NOT EXISTS (SELECT 1 FROM app_users u WHERE u.userid = p.userid) THEN 'unknown_userid'
            WHEN NOT EXISTS (SELECT 1 FROM products pr WHERE pr.product_id = p.product_id) THEN 'unknown_product_id'
       END AS reject_reason
FROM purchases p
