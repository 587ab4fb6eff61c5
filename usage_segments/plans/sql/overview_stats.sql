-- Headline metrics over the serving rows.
SELECT count(*) AS total_customers,
       count(DISTINCT CASE WHEN intl_total_calls > 0 THEN subscriberid END) AS international_users,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE intl_total_calls > 0) AS DOUBLE) / count(*) * 100 ELSE 0.0 END AS international_percentage,
       avg(voice_total_duration_mins) AS avg_voice_mins,
       avg(voice_total_calls) AS avg_voice_calls,
       coalesce(sum(voice_total_duration_mins), 0.0) AS total_voice_mins,
       CAST(coalesce(sum(voice_morning_calls), 0) AS BIGINT) AS morning_calls,
       CAST(coalesce(sum(voice_evening_calls), 0) AS BIGINT) AS evening_calls,
       CAST(coalesce(sum(voice_night_calls), 0) AS BIGINT) AS night_calls,
       CAST(coalesce(sum(sms_total_messages), 0) AS BIGINT) AS total_sms,
       avg(sms_total_messages) AS avg_sms_per_user,
       coalesce(avg(sms_total_messages) FILTER (WHERE sms_total_messages > 0), 0.0) AS avg_sms_per_active_user,
       count(*) FILTER (WHERE sms_total_messages > 0) AS sms_users,
       avg(data_total_mb) AS avg_data_mb,
       avg(data_downlink_mb) AS avg_download_mb,
       avg(data_uplink_mb) AS avg_upload_mb,
       coalesce(sum(data_total_mb), 0.0) / 1024 AS total_data_gb,
       CAST(coalesce(sum(call_lover), 0) AS BIGINT) AS call_lovers,
       CAST(coalesce(sum(data_lover), 0) AS BIGINT) AS data_lovers,
       CAST(coalesce(sum(download_lover), 0) AS BIGINT) AS download_lovers,
       CAST(coalesce(sum(upload_lover), 0) AS BIGINT) AS upload_lovers
FROM serving
