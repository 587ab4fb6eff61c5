-- Persona of every serving row from international use and population percentiles.
WITH q AS (
  SELECT quantile_cont(data_total_mb, 0.5) AS mb50, quantile_cont(data_total_mb, 0.75) AS mb75,
         quantile_cont(voice_total_calls, 0.75) AS c75, quantile_cont(sms_total_messages, 0.75) AS s75,
         quantile_cont(sms_total_messages, 0.25) AS s25
  FROM serving)
SELECT subscriberid, CASE WHEN intl_total_calls > 0 AND data_total_mb > mb50 THEN 'International Data Users'
            WHEN intl_total_calls > 0 THEN 'International Callers'
            WHEN voice_total_calls > c75 THEN 'Heavy Voice Users'
            WHEN data_total_mb > mb75 THEN 'Heavy Data Users'
            WHEN sms_total_messages > s75 THEN 'SMS Enthusiasts'
            ELSE 'Light Users' END AS persona
FROM serving, q
