-- Shared derivations of the exports, for DuckDB over views named after the
-- tables: NaN becomes NULL; golden rows (usage LEFT JOIN international with
-- the membership flag); serving rows (numeric nulls 0, labels attached).
usage_clean AS (
  SELECT subscriberid,
         CASE WHEN isnan(voice_total_duration_mins) THEN NULL ELSE voice_total_duration_mins END AS voice_total_duration_mins,
         voice_total_calls,
         CASE WHEN isnan(voice_avg_duration_mins) THEN NULL ELSE voice_avg_duration_mins END AS voice_avg_duration_mins,
         voice_morning_calls, voice_evening_calls, voice_night_calls, sms_total_messages,
         CASE WHEN isnan(data_total_mb) THEN NULL ELSE data_total_mb END AS data_total_mb,
         CASE WHEN isnan(data_downlink_mb) THEN NULL ELSE data_downlink_mb END AS data_downlink_mb,
         CASE WHEN isnan(data_uplink_mb) THEN NULL ELSE data_uplink_mb END AS data_uplink_mb,
         call_lover, data_lover, download_lover, upload_lover, tariff_plan, home_region, extracted_at
  FROM subscriber_usage
),
intl_clean AS (
  SELECT subscriberid, intl_total_calls,
         CASE WHEN isnan(intl_total_duration_mins) THEN NULL ELSE intl_total_duration_mins END AS intl_total_duration_mins,
         intl_countries_called, intl_top_country, intl_all_countries
  FROM intl_usage
),
golden AS (
  SELECT u.*,
         CASE WHEN i.subscriberid IS NULL THEN 0 ELSE i.intl_total_calls END AS intl_total_calls,
         CASE WHEN i.subscriberid IS NULL THEN 0.0 ELSE i.intl_total_duration_mins END AS intl_total_duration_mins,
         CASE WHEN i.subscriberid IS NULL THEN 0 ELSE i.intl_countries_called END AS intl_countries_called,
         CASE WHEN i.subscriberid IS NULL THEN '' ELSE i.intl_top_country END AS intl_top_country,
         CASE WHEN i.subscriberid IS NULL THEN '' ELSE i.intl_all_countries END AS intl_all_countries,
         CASE WHEN i.subscriberid IS NULL THEN 0 ELSE 1 END AS is_international_user
  FROM usage_clean u LEFT JOIN intl_clean i ON u.subscriberid = i.subscriberid
),
features AS (
  SELECT subscriberid,
         coalesce(voice_total_duration_mins, 0.0) AS voice_total_duration_mins,
         coalesce(voice_total_calls, 0) AS voice_total_calls,
         coalesce(sms_total_messages, 0) AS sms_total_messages,
         coalesce(data_total_mb, 0.0) AS data_total_mb,
         coalesce(intl_total_calls, 0) AS intl_total_calls,
         coalesce(intl_total_duration_mins, 0.0) AS intl_total_duration_mins,
         is_international_user
  FROM golden
),
serving AS (
  SELECT u.subscriberid,
         coalesce(u.voice_total_duration_mins, 0.0) AS voice_total_duration_mins,
         coalesce(u.voice_total_calls, 0) AS voice_total_calls,
         coalesce(u.voice_avg_duration_mins, 0.0) AS voice_avg_duration_mins,
         coalesce(u.voice_morning_calls, 0) AS voice_morning_calls,
         coalesce(u.voice_evening_calls, 0) AS voice_evening_calls,
         coalesce(u.voice_night_calls, 0) AS voice_night_calls,
         coalesce(u.sms_total_messages, 0) AS sms_total_messages,
         coalesce(u.data_total_mb, 0.0) AS data_total_mb,
         coalesce(u.data_downlink_mb, 0.0) AS data_downlink_mb,
         coalesce(u.data_uplink_mb, 0.0) AS data_uplink_mb,
         coalesce(u.call_lover, 0) AS call_lover,
         coalesce(u.data_lover, 0) AS data_lover,
         coalesce(u.download_lover, 0) AS download_lover,
         coalesce(u.upload_lover, 0) AS upload_lover,
         u.tariff_plan, u.home_region, u.extracted_at,
         coalesce(i.intl_total_calls, 0) AS intl_total_calls,
         coalesce(i.intl_total_duration_mins, 0.0) AS intl_total_duration_mins,
         coalesce(i.intl_countries_called, 0) AS intl_countries_called,
         i.intl_top_country, i.intl_all_countries,
         l.kmeans_cluster, l.dbscan_cluster
  FROM usage_clean u
  LEFT JOIN intl_clean i ON u.subscriberid = i.subscriberid
  LEFT JOIN segment_labels l ON u.subscriberid = l.subscriberid
),
labelled_kmeans AS (
  SELECT g.*, l.kmeans_cluster AS label
  FROM golden g JOIN segment_labels l ON g.subscriberid = l.subscriberid
  WHERE l.kmeans_cluster IS NOT NULL
),
labelled_dbscan AS (
  SELECT g.*, l.dbscan_cluster AS label
  FROM golden g JOIN segment_labels l ON g.subscriberid = l.subscriberid
  WHERE l.dbscan_cluster IS NOT NULL
)
