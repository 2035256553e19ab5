-- Purchases around 2020-12-04, and a thirteenth of those in the 364 days before.
SELECT product_id,
       count(*) FILTER (WHERE created_date BETWEEN DATE '2020-11-06' AND DATE '2020-12-03') AS previous,
       count(*) FILTER (WHERE created_date BETWEEN DATE '2020-12-04' AND DATE '2020-12-31') AS actual,
       count(*) FILTER (WHERE created_date BETWEEN DATE '2019-12-06' AND DATE '2020-12-03') / 13.0::DOUBLE AS forecast
FROM purchases WHERE product_id IS NOT NULL AND created_date IS NOT NULL
GROUP BY product_id HAVING min(created_date) < DATE '2020-12-04'
