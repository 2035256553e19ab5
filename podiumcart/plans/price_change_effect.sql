-- Each new price with the purchases of its product counted one by one.
WITH prices AS (SELECT DISTINCT product_id, valid_from, price FROM product_prices),
changes AS (SELECT product_id, valid_from, lag(price) OVER w AS old_price, price AS new_price, row_number() OVER w AS number
            FROM prices WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)),
feed AS (SELECT min(created_date) AS first_day, max(created_date) AS last_day FROM purchases)
SELECT product_id, valid_from, old_price, new_price,
       (SELECT count(*) FROM purchases b WHERE b.product_id = c.product_id AND b.created_date BETWEEN c.valid_from - 28 AND c.valid_from - 1) AS purchases_before,
       (SELECT count(*) FROM purchases b WHERE b.product_id = c.product_id AND b.created_date BETWEEN c.valid_from AND c.valid_from + 27) AS purchases_after
FROM changes c, feed
WHERE number > 1 AND valid_from - 28 >= first_day AND valid_from + 27 <= last_day
