-- Segment type per stored k-means cluster from its strongest flag above 20%.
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
SELECT CAST(label AS INTEGER) AS cluster_id, primary_type, best AS max_match_pct FROM typed
