-- Rows written per commerce catalog table: every delivered row.
SELECT 'users' AS table_name, count(*) AS row_count FROM app_users
UNION ALL
SELECT 'goldusers_signup', count(*) FROM gold_members
UNION ALL
SELECT 'product', count(*) FROM products
UNION ALL
SELECT 'sales', count(*) FROM purchases
