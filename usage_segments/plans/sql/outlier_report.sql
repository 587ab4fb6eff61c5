-- Per feature: interpolated 99th-percentile cap and rows strictly above it.
WITH caps AS (
SELECT
  quantile_cont(voice_total_duration_mins, 0.99) AS cap_voice_total_duration_mins,
  quantile_cont(voice_total_calls, 0.99) AS cap_voice_total_calls,
  quantile_cont(sms_total_messages, 0.99) AS cap_sms_total_messages,
  quantile_cont(data_total_mb, 0.99) AS cap_data_total_mb,
  quantile_cont(intl_total_calls, 0.99) AS cap_intl_total_calls,
  quantile_cont(intl_total_duration_mins, 0.99) AS cap_intl_total_duration_mins
FROM features)
SELECT 'voice_total_duration_mins' AS feature, CAST(cap_voice_total_duration_mins AS DOUBLE) AS cap, (SELECT count(*) FROM features f WHERE f.voice_total_duration_mins > caps.cap_voice_total_duration_mins) AS n_above FROM caps
UNION ALL
SELECT 'voice_total_calls' AS feature, CAST(cap_voice_total_calls AS DOUBLE) AS cap, (SELECT count(*) FROM features f WHERE f.voice_total_calls > caps.cap_voice_total_calls) AS n_above FROM caps
UNION ALL
SELECT 'sms_total_messages' AS feature, CAST(cap_sms_total_messages AS DOUBLE) AS cap, (SELECT count(*) FROM features f WHERE f.sms_total_messages > caps.cap_sms_total_messages) AS n_above FROM caps
UNION ALL
SELECT 'data_total_mb' AS feature, CAST(cap_data_total_mb AS DOUBLE) AS cap, (SELECT count(*) FROM features f WHERE f.data_total_mb > caps.cap_data_total_mb) AS n_above FROM caps
UNION ALL
SELECT 'intl_total_calls' AS feature, CAST(cap_intl_total_calls AS DOUBLE) AS cap, (SELECT count(*) FROM features f WHERE f.intl_total_calls > caps.cap_intl_total_calls) AS n_above FROM caps
UNION ALL
SELECT 'intl_total_duration_mins' AS feature, CAST(cap_intl_total_duration_mins AS DOUBLE) AS cap, (SELECT count(*) FROM features f WHERE f.intl_total_duration_mins > caps.cap_intl_total_duration_mins) AS n_above FROM caps
