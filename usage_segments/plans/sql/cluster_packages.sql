-- A tariff package per stored k-means cluster: mean usage plus 20%, snapped to tiers.
WITH prof AS (
  SELECT label, count(*) AS size,
    avg(CAST(voice_total_duration_mins AS DOUBLE)) AS mean_voice_total_duration_mins,
    avg(CAST(voice_total_calls AS DOUBLE)) AS mean_voice_total_calls,
    avg(CAST(sms_total_messages AS DOUBLE)) AS mean_sms_total_messages,
    avg(CAST(data_total_mb AS DOUBLE)) AS mean_data_total_mb,
    avg(CAST(intl_total_calls AS DOUBLE)) AS mean_intl_total_calls,
    avg(CAST(intl_total_duration_mins AS DOUBLE)) AS mean_intl_total_duration_mins,
    avg(CAST(is_international_user AS DOUBLE)) AS mean_is_international_user,
    avg(CAST(call_lover AS DOUBLE)) * 100 AS pct_call_lover,
    avg(CAST(data_lover AS DOUBLE)) * 100 AS pct_data_lover,
    avg(CAST(upload_lover AS DOUBLE)) * 100 AS pct_upload_lover,
    avg(CAST(download_lover AS DOUBLE)) * 100 AS pct_download_lover
  FROM labelled_kmeans GROUP BY label),
rules AS (
  SELECT *,
    CASE WHEN len(list_filter([
        CASE WHEN mean_voice_total_calls > avg(mean_voice_total_calls) OVER () THEN 'High Voice' END,
        CASE WHEN mean_data_total_mb > avg(mean_data_total_mb) OVER () THEN 'High Data' END,
        CASE WHEN mean_is_international_user > 0.1 THEN 'International' END,
        CASE WHEN mean_sms_total_messages > avg(mean_sms_total_messages) OVER () THEN 'High SMS' END], lambda x: x IS NOT NULL)) = 0
      THEN ['Low Usage']
      ELSE list_filter([
        CASE WHEN mean_voice_total_calls > avg(mean_voice_total_calls) OVER () THEN 'High Voice' END,
        CASE WHEN mean_data_total_mb > avg(mean_data_total_mb) OVER () THEN 'High Data' END,
        CASE WHEN mean_is_international_user > 0.1 THEN 'International' END,
        CASE WHEN mean_sms_total_messages > avg(mean_sms_total_messages) OVER () THEN 'High SMS' END], lambda x: x IS NOT NULL) END AS traits,
    greatest(CASE WHEN pct_call_lover > 20 THEN pct_call_lover END, CASE WHEN pct_data_lover > 20 THEN pct_data_lover END,
             CASE WHEN pct_upload_lover > 20 THEN pct_upload_lover END, CASE WHEN pct_download_lover > 20 THEN pct_download_lover END) AS best
  FROM prof),
typed AS (
  SELECT *,
    CASE WHEN best IS NULL THEN 'General User'
         WHEN pct_call_lover = best THEN 'Call User'
         WHEN pct_data_lover = best THEN 'Data User'
         WHEN pct_upload_lover = best THEN 'Upload User'
         ELSE 'Download User' END AS primary_type
  FROM rules)
SELECT CAST(label AS INTEGER) AS cluster_id, primary_type AS cluster_type, traits AS characteristics,
  CAST(CASE WHEN mean_data_total_mb / 1024 * 1.2 IS NULL OR mean_data_total_mb / 1024 * 1.2 <= 0 THEN 0.5 ELSE CASE WHEN abs(mean_data_total_mb / 1024 * 1.2 - 0.5) <= abs(mean_data_total_mb / 1024 * 1.2 - 1) THEN 0.5 ELSE CASE WHEN abs(mean_data_total_mb / 1024 * 1.2 - 1) <= abs(mean_data_total_mb / 1024 * 1.2 - 2) THEN 1 ELSE CASE WHEN abs(mean_data_total_mb / 1024 * 1.2 - 2) <= abs(mean_data_total_mb / 1024 * 1.2 - 3) THEN 2 ELSE CASE WHEN abs(mean_data_total_mb / 1024 * 1.2 - 3) <= abs(mean_data_total_mb / 1024 * 1.2 - 5) THEN 3 ELSE CASE WHEN abs(mean_data_total_mb / 1024 * 1.2 - 5) <= abs(mean_data_total_mb / 1024 * 1.2 - 7) THEN 5 ELSE CASE WHEN abs(mean_data_total_mb / 1024 * 1.2 - 7) <= abs(mean_data_total_mb / 1024 * 1.2 - 10) THEN 7 ELSE CASE WHEN abs(mean_data_total_mb / 1024 * 1.2 - 10) <= abs(mean_data_total_mb / 1024 * 1.2 - 15) THEN 10 ELSE CASE WHEN abs(mean_data_total_mb / 1024 * 1.2 - 15) <= abs(mean_data_total_mb / 1024 * 1.2 - 20) THEN 15 ELSE CASE WHEN abs(mean_data_total_mb / 1024 * 1.2 - 20) <= abs(mean_data_total_mb / 1024 * 1.2 - 30) THEN 20 ELSE CASE WHEN abs(mean_data_total_mb / 1024 * 1.2 - 30) <= abs(mean_data_total_mb / 1024 * 1.2 - 50) THEN 30 ELSE CASE WHEN abs(mean_data_total_mb / 1024 * 1.2 - 50) <= abs(mean_data_total_mb / 1024 * 1.2 - 100) THEN 50 ELSE 100 END END END END END END END END END END END END AS DOUBLE) AS data_package_gb,
  CAST(CASE WHEN mean_voice_total_duration_mins * 1.2 IS NULL OR mean_voice_total_duration_mins * 1.2 <= 0 THEN 50 ELSE CASE WHEN abs(mean_voice_total_duration_mins * 1.2 - 50) <= abs(mean_voice_total_duration_mins * 1.2 - 100) THEN 50 ELSE CASE WHEN abs(mean_voice_total_duration_mins * 1.2 - 100) <= abs(mean_voice_total_duration_mins * 1.2 - 150) THEN 100 ELSE CASE WHEN abs(mean_voice_total_duration_mins * 1.2 - 150) <= abs(mean_voice_total_duration_mins * 1.2 - 200) THEN 150 ELSE CASE WHEN abs(mean_voice_total_duration_mins * 1.2 - 200) <= abs(mean_voice_total_duration_mins * 1.2 - 300) THEN 200 ELSE CASE WHEN abs(mean_voice_total_duration_mins * 1.2 - 300) <= abs(mean_voice_total_duration_mins * 1.2 - 500) THEN 300 ELSE CASE WHEN abs(mean_voice_total_duration_mins * 1.2 - 500) <= abs(mean_voice_total_duration_mins * 1.2 - 750) THEN 500 ELSE CASE WHEN abs(mean_voice_total_duration_mins * 1.2 - 750) <= abs(mean_voice_total_duration_mins * 1.2 - 1000) THEN 750 ELSE CASE WHEN abs(mean_voice_total_duration_mins * 1.2 - 1000) <= abs(mean_voice_total_duration_mins * 1.2 - 1500) THEN 1000 ELSE CASE WHEN abs(mean_voice_total_duration_mins * 1.2 - 1500) <= abs(mean_voice_total_duration_mins * 1.2 - 2000) THEN 1500 ELSE CASE WHEN abs(mean_voice_total_duration_mins * 1.2 - 2000) <= abs(mean_voice_total_duration_mins * 1.2 - 3000) THEN 2000 ELSE CASE WHEN abs(mean_voice_total_duration_mins * 1.2 - 3000) <= abs(mean_voice_total_duration_mins * 1.2 - 5000) THEN 3000 ELSE 5000 END END END END END END END END END END END END AS INTEGER) AS call_minutes_package,
  CAST(CASE WHEN mean_sms_total_messages * 1.2 IS NULL OR mean_sms_total_messages * 1.2 <= 0 THEN 0 ELSE CASE WHEN abs(mean_sms_total_messages * 1.2 - 0) <= abs(mean_sms_total_messages * 1.2 - 50) THEN 0 ELSE CASE WHEN abs(mean_sms_total_messages * 1.2 - 50) <= abs(mean_sms_total_messages * 1.2 - 100) THEN 50 ELSE CASE WHEN abs(mean_sms_total_messages * 1.2 - 100) <= abs(mean_sms_total_messages * 1.2 - 200) THEN 100 ELSE CASE WHEN abs(mean_sms_total_messages * 1.2 - 200) <= abs(mean_sms_total_messages * 1.2 - 500) THEN 200 ELSE CASE WHEN abs(mean_sms_total_messages * 1.2 - 500) <= abs(mean_sms_total_messages * 1.2 - 1000) THEN 500 ELSE CASE WHEN abs(mean_sms_total_messages * 1.2 - 1000) <= abs(mean_sms_total_messages * 1.2 - 2000) THEN 1000 ELSE 2000 END END END END END END END AS INTEGER) AS sms_package,
  CAST(CASE WHEN coalesce(mean_is_international_user > 0.05, false) THEN CASE WHEN mean_intl_total_duration_mins * 1.2 IS NULL OR mean_intl_total_duration_mins * 1.2 <= 0 THEN 0 ELSE CASE WHEN abs(mean_intl_total_duration_mins * 1.2 - 0) <= abs(mean_intl_total_duration_mins * 1.2 - 10) THEN 0 ELSE CASE WHEN abs(mean_intl_total_duration_mins * 1.2 - 10) <= abs(mean_intl_total_duration_mins * 1.2 - 20) THEN 10 ELSE CASE WHEN abs(mean_intl_total_duration_mins * 1.2 - 20) <= abs(mean_intl_total_duration_mins * 1.2 - 30) THEN 20 ELSE CASE WHEN abs(mean_intl_total_duration_mins * 1.2 - 30) <= abs(mean_intl_total_duration_mins * 1.2 - 50) THEN 30 ELSE CASE WHEN abs(mean_intl_total_duration_mins * 1.2 - 50) <= abs(mean_intl_total_duration_mins * 1.2 - 100) THEN 50 ELSE CASE WHEN abs(mean_intl_total_duration_mins * 1.2 - 100) <= abs(mean_intl_total_duration_mins * 1.2 - 200) THEN 100 ELSE 200 END END END END END END END ELSE 0 END AS INTEGER) AS international_addon_mins,
  coalesce(mean_is_international_user > 0.05, false) AS includes_international,
  mean_data_total_mb AS avg_data_mb, mean_voice_total_duration_mins AS avg_voice_mins, mean_sms_total_messages AS avg_sms, mean_intl_total_duration_mins AS avg_intl_mins
FROM typed
