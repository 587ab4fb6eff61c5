-- Calls per daypart, their shares and the peak daypart.
WITH s AS (
  SELECT CAST(coalesce(sum(voice_morning_calls), 0) AS BIGINT) AS m,
         CAST(coalesce(sum(voice_evening_calls), 0) AS BIGINT) AS e,
         CAST(coalesce(sum(voice_night_calls), 0) AS BIGINT) AS n
  FROM serving)
SELECT m AS morning_calls, e AS evening_calls, n AS night_calls,
       CASE WHEN m + e + n > 0 THEN CAST(m AS DOUBLE) / (m + e + n) * 100 ELSE 0.0 END AS morning_pct,
       CASE WHEN m + e + n > 0 THEN CAST(e AS DOUBLE) / (m + e + n) * 100 ELSE 0.0 END AS evening_pct,
       CASE WHEN m + e + n > 0 THEN CAST(n AS DOUBLE) / (m + e + n) * 100 ELSE 0.0 END AS night_pct,
       CASE WHEN m >= e AND m >= n THEN 'Morning' WHEN e >= n THEN 'Evening' ELSE 'Night' END AS peak_time
FROM s
