-- Mean of each raw clustering feature per stored k-means label.
SELECT CAST(label AS INTEGER) AS label,
  avg(CAST(voice_total_duration_mins AS DOUBLE)) AS mean_voice_total_duration_mins,
  avg(CAST(voice_total_calls AS DOUBLE)) AS mean_voice_total_calls,
  avg(CAST(sms_total_messages AS DOUBLE)) AS mean_sms_total_messages,
  avg(CAST(data_total_mb AS DOUBLE)) AS mean_data_total_mb,
  avg(CAST(intl_total_calls AS DOUBLE)) AS mean_intl_total_calls,
  avg(CAST(intl_total_duration_mins AS DOUBLE)) AS mean_intl_total_duration_mins,
  avg(CAST(is_international_user AS DOUBLE)) AS mean_is_international_user
FROM labelled_kmeans GROUP BY label
