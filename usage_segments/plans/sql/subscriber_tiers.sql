-- Each serving row's usage snapped to the nearest business tiers.
SELECT subscriberid,
  CAST(CASE WHEN data_total_mb / 1024 IS NULL OR data_total_mb / 1024 <= 0 THEN 0.5 ELSE CASE WHEN abs(data_total_mb / 1024 - 0.5) <= abs(data_total_mb / 1024 - 1) THEN 0.5 ELSE CASE WHEN abs(data_total_mb / 1024 - 1) <= abs(data_total_mb / 1024 - 2) THEN 1 ELSE CASE WHEN abs(data_total_mb / 1024 - 2) <= abs(data_total_mb / 1024 - 3) THEN 2 ELSE CASE WHEN abs(data_total_mb / 1024 - 3) <= abs(data_total_mb / 1024 - 5) THEN 3 ELSE CASE WHEN abs(data_total_mb / 1024 - 5) <= abs(data_total_mb / 1024 - 7) THEN 5 ELSE CASE WHEN abs(data_total_mb / 1024 - 7) <= abs(data_total_mb / 1024 - 10) THEN 7 ELSE CASE WHEN abs(data_total_mb / 1024 - 10) <= abs(data_total_mb / 1024 - 15) THEN 10 ELSE CASE WHEN abs(data_total_mb / 1024 - 15) <= abs(data_total_mb / 1024 - 20) THEN 15 ELSE CASE WHEN abs(data_total_mb / 1024 - 20) <= abs(data_total_mb / 1024 - 30) THEN 20 ELSE CASE WHEN abs(data_total_mb / 1024 - 30) <= abs(data_total_mb / 1024 - 50) THEN 30 ELSE CASE WHEN abs(data_total_mb / 1024 - 50) <= abs(data_total_mb / 1024 - 100) THEN 50 ELSE 100 END END END END END END END END END END END END AS DOUBLE) AS data_tier_gb,
  CAST(CASE WHEN voice_total_duration_mins IS NULL OR voice_total_duration_mins <= 0 THEN 50 ELSE CASE WHEN abs(voice_total_duration_mins - 50) <= abs(voice_total_duration_mins - 100) THEN 50 ELSE CASE WHEN abs(voice_total_duration_mins - 100) <= abs(voice_total_duration_mins - 150) THEN 100 ELSE CASE WHEN abs(voice_total_duration_mins - 150) <= abs(voice_total_duration_mins - 200) THEN 150 ELSE CASE WHEN abs(voice_total_duration_mins - 200) <= abs(voice_total_duration_mins - 300) THEN 200 ELSE CASE WHEN abs(voice_total_duration_mins - 300) <= abs(voice_total_duration_mins - 500) THEN 300 ELSE CASE WHEN abs(voice_total_duration_mins - 500) <= abs(voice_total_duration_mins - 750) THEN 500 ELSE CASE WHEN abs(voice_total_duration_mins - 750) <= abs(voice_total_duration_mins - 1000) THEN 750 ELSE CASE WHEN abs(voice_total_duration_mins - 1000) <= abs(voice_total_duration_mins - 1500) THEN 1000 ELSE CASE WHEN abs(voice_total_duration_mins - 1500) <= abs(voice_total_duration_mins - 2000) THEN 1500 ELSE CASE WHEN abs(voice_total_duration_mins - 2000) <= abs(voice_total_duration_mins - 3000) THEN 2000 ELSE CASE WHEN abs(voice_total_duration_mins - 3000) <= abs(voice_total_duration_mins - 5000) THEN 3000 ELSE 5000 END END END END END END END END END END END END AS INTEGER) AS minutes_tier,
  CAST(CASE WHEN sms_total_messages IS NULL OR sms_total_messages <= 0 THEN 0 ELSE CASE WHEN abs(sms_total_messages - 0) <= abs(sms_total_messages - 50) THEN 0 ELSE CASE WHEN abs(sms_total_messages - 50) <= abs(sms_total_messages - 100) THEN 50 ELSE CASE WHEN abs(sms_total_messages - 100) <= abs(sms_total_messages - 200) THEN 100 ELSE CASE WHEN abs(sms_total_messages - 200) <= abs(sms_total_messages - 500) THEN 200 ELSE CASE WHEN abs(sms_total_messages - 500) <= abs(sms_total_messages - 1000) THEN 500 ELSE CASE WHEN abs(sms_total_messages - 1000) <= abs(sms_total_messages - 2000) THEN 1000 ELSE 2000 END END END END END END END AS INTEGER) AS sms_tier,
  CAST(CASE WHEN intl_total_duration_mins IS NULL OR intl_total_duration_mins <= 0 THEN 0 ELSE CASE WHEN abs(intl_total_duration_mins - 0) <= abs(intl_total_duration_mins - 10) THEN 0 ELSE CASE WHEN abs(intl_total_duration_mins - 10) <= abs(intl_total_duration_mins - 20) THEN 10 ELSE CASE WHEN abs(intl_total_duration_mins - 20) <= abs(intl_total_duration_mins - 30) THEN 20 ELSE CASE WHEN abs(intl_total_duration_mins - 30) <= abs(intl_total_duration_mins - 50) THEN 30 ELSE CASE WHEN abs(intl_total_duration_mins - 50) <= abs(intl_total_duration_mins - 100) THEN 50 ELSE CASE WHEN abs(intl_total_duration_mins - 100) <= abs(intl_total_duration_mins - 200) THEN 100 ELSE 200 END END END END END END END AS INTEGER) AS intl_tier
FROM serving
