-- Total calls per daypart, one row each.
SELECT 'Morning' AS period, CAST(coalesce(sum(voice_morning_calls), 0) AS BIGINT) AS calls FROM serving
UNION ALL
SELECT 'Evening' AS period, CAST(coalesce(sum(voice_evening_calls), 0) AS BIGINT) AS calls FROM serving
UNION ALL
SELECT 'Night' AS period, CAST(coalesce(sum(voice_night_calls), 0) AS BIGINT) AS calls FROM serving
