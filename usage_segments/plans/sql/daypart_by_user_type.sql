-- Daypart call totals for call lovers (flag 1) and the others (flag 0).
SELECT 'call_lovers' AS user_type,
       CAST(coalesce(sum(voice_morning_calls) FILTER (WHERE call_lover = 1), 0) AS BIGINT) AS morning,
       CAST(coalesce(sum(voice_evening_calls) FILTER (WHERE call_lover = 1), 0) AS BIGINT) AS evening,
       CAST(coalesce(sum(voice_night_calls) FILTER (WHERE call_lover = 1), 0) AS BIGINT) AS night
FROM serving
UNION ALL
SELECT 'others' AS user_type,
       CAST(coalesce(sum(voice_morning_calls) FILTER (WHERE call_lover = 0), 0) AS BIGINT) AS morning,
       CAST(coalesce(sum(voice_evening_calls) FILTER (WHERE call_lover = 0), 0) AS BIGINT) AS evening,
       CAST(coalesce(sum(voice_night_calls) FILTER (WHERE call_lover = 0), 0) AS BIGINT) AS night
FROM serving
