-- Row count, column count and column names of the serving table.
SELECT count(*) AS row_count, CAST(25 AS INTEGER) AS column_count,
  ['subscriberid', 'voice_total_duration_mins', 'voice_total_calls', 'voice_avg_duration_mins', 'voice_morning_calls', 'voice_evening_calls', 'voice_night_calls', 'sms_total_messages', 'data_total_mb', 'data_downlink_mb', 'data_uplink_mb', 'call_lover', 'data_lover', 'download_lover', 'upload_lover', 'tariff_plan', 'home_region', 'extracted_at', 'intl_total_calls', 'intl_total_duration_mins', 'intl_countries_called', 'intl_top_country', 'intl_all_countries', 'kmeans_cluster', 'dbscan_cluster'] AS column_names
FROM serving
