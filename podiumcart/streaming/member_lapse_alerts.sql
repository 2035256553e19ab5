-- Candidate days are 91 days after each purchase day; what was known when they began decides.
WITH p AS (SELECT userid, created_date, recorded_at FROM purchases WHERE userid IS NOT NULL AND created_date IS NOT NULL),
asked AS (SELECT DISTINCT p.userid, p.created_date + 91 AS alert_date FROM p
          JOIN gold_members g ON g.userid = p.userid AND p.created_date + 91 >= g.gold_signup_date
          WHERE CAST(p.created_date + 91 AS TIMESTAMP) <= (SELECT max(recorded_at) FROM purchases)),
known AS (SELECT a.userid, a.alert_date, max(p.created_date) AS last_date FROM asked a
          JOIN p ON p.userid = a.userid AND p.recorded_at < CAST(a.alert_date AS TIMESTAMP) GROUP BY a.userid, a.alert_date)
SELECT userid, last_date, alert_date FROM known WHERE alert_date - last_date = 91
