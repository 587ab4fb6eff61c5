-- Per serving row: daypart shares, international details, data split, SMS band and flags.
WITH q AS (
  SELECT quantile_cont(data_total_mb, 0.5) AS mb50, quantile_cont(data_total_mb, 0.75) AS mb75,
         quantile_cont(voice_total_calls, 0.75) AS c75, quantile_cont(sms_total_messages, 0.75) AS s75,
         quantile_cont(sms_total_messages, 0.25) AS s25
  FROM serving)
SELECT subscriberid, voice_total_duration_mins, voice_total_calls, voice_avg_duration_mins,
       voice_morning_calls AS morning_calls, voice_evening_calls AS evening_calls, voice_night_calls AS night_calls,
       CASE WHEN (voice_morning_calls + voice_evening_calls + voice_night_calls) > 0 THEN CAST(voice_morning_calls AS DOUBLE) / (voice_morning_calls + voice_evening_calls + voice_night_calls) * 100 ELSE 0.0 END AS morning_pct,
       CASE WHEN (voice_morning_calls + voice_evening_calls + voice_night_calls) > 0 THEN CAST(voice_evening_calls AS DOUBLE) / (voice_morning_calls + voice_evening_calls + voice_night_calls) * 100 ELSE 0.0 END AS evening_pct,
       CASE WHEN (voice_morning_calls + voice_evening_calls + voice_night_calls) > 0 THEN CAST(voice_night_calls AS DOUBLE) / (voice_morning_calls + voice_evening_calls + voice_night_calls) * 100 ELSE 0.0 END AS night_pct,
       intl_total_calls, intl_total_duration_mins, intl_countries_called AS countries_called,
       coalesce(intl_top_country, 'N/A') AS top_country, coalesce(intl_all_countries, 'N/A') AS all_countries,
       intl_total_calls > 0 AS is_international,
       data_total_mb AS total_mb, data_downlink_mb AS download_mb, data_uplink_mb AS upload_mb,
       CASE WHEN data_total_mb > 0 THEN CAST(data_downlink_mb AS DOUBLE) / data_total_mb * 100 ELSE 0.0 END AS download_pct,
       CASE WHEN data_total_mb > 0 THEN CAST(data_uplink_mb AS DOUBLE) / data_total_mb * 100 ELSE 0.0 END AS upload_pct,
       sms_total_messages, CASE WHEN sms_total_messages > s75 THEN 'High' WHEN sms_total_messages > s25 THEN 'Medium' ELSE 'Low' END AS sms_frequency,
       call_lover <> 0 AS call_lover, data_lover <> 0 AS data_lover, download_lover <> 0 AS download_lover, upload_lover <> 0 AS upload_lover,
       kmeans_cluster, dbscan_cluster
FROM serving, q
