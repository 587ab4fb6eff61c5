-- SMS adoption, non-users, low-adoption alert and usage level.
WITH s AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE sms_total_messages > 0) AS users, avg(sms_total_messages) AS a
  FROM serving),
p AS (
  SELECT n, users, a, CASE WHEN n > 0 THEN CAST(users AS DOUBLE) / n * 100 ELSE 0.0 END AS adoption FROM s)
SELECT users AS sms_users, adoption AS adoption_pct, n - users AS non_users, 100.0 - adoption AS non_user_pct,
       adoption < 5 AS low_adoption_alert, a AS avg_sms_per_user,
       CASE WHEN a < 1 THEN 'very low' WHEN a < 50 THEN 'moderate' ELSE 'high' END AS usage_level
FROM p
