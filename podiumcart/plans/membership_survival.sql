-- Days from account to gold membership, or to the last day for those who haven't joined.
WITH members AS (SELECT DISTINCT userid, gold_signup_date FROM gold_members),
watched AS (SELECT CASE WHEN gold_signup_date <= DATE '2020-12-31' THEN gold_signup_date - signup_date ELSE DATE '2020-12-31' - signup_date END AS days,
                   coalesce(gold_signup_date <= DATE '2020-12-31', false) AS did_join
            FROM app_users LEFT JOIN members USING (userid)
            WHERE signup_date <= DATE '2020-12-31' AND (gold_signup_date IS NULL OR gold_signup_date >= signup_date)),
steps AS (SELECT days, count(*) AS joined FROM watched WHERE did_join GROUP BY days),
risks AS (SELECT s.days, (SELECT count(*) FROM watched w WHERE w.days >= s.days) AS at_risk, s.joined FROM steps s)
SELECT CAST(days AS INTEGER) AS days, at_risk, joined,
       (SELECT product(1 - o.joined / o.at_risk) FROM risks o WHERE o.days <= r.days) AS not_yet_gold
FROM risks r
