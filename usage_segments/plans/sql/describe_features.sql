-- count, mean, sample std, min, interpolated quartiles and max of the capped features.
WITH caps AS (
SELECT
  quantile_cont(voice_total_duration_mins, 0.99) AS cap_voice_total_duration_mins,
  quantile_cont(voice_total_calls, 0.99) AS cap_voice_total_calls,
  quantile_cont(sms_total_messages, 0.99) AS cap_sms_total_messages,
  quantile_cont(data_total_mb, 0.99) AS cap_data_total_mb,
  quantile_cont(intl_total_calls, 0.99) AS cap_intl_total_calls,
  quantile_cont(intl_total_duration_mins, 0.99) AS cap_intl_total_duration_mins
FROM features),
capped AS (
SELECT
  least(CAST(voice_total_duration_mins AS DOUBLE), cap_voice_total_duration_mins) AS voice_total_duration_mins,
  least(CAST(voice_total_calls AS DOUBLE), cap_voice_total_calls) AS voice_total_calls,
  least(CAST(sms_total_messages AS DOUBLE), cap_sms_total_messages) AS sms_total_messages,
  least(CAST(data_total_mb AS DOUBLE), cap_data_total_mb) AS data_total_mb,
  least(CAST(intl_total_calls AS DOUBLE), cap_intl_total_calls) AS intl_total_calls,
  least(CAST(intl_total_duration_mins AS DOUBLE), cap_intl_total_duration_mins) AS intl_total_duration_mins,
  CAST(is_international_user AS DOUBLE) AS is_international_user
FROM features, caps)
SELECT 'voice_total_duration_mins' AS feature, count(voice_total_duration_mins) AS count, avg(voice_total_duration_mins) AS mean, stddev_samp(voice_total_duration_mins) AS std, min(voice_total_duration_mins) AS min, quantile_cont(voice_total_duration_mins, 0.25) AS p25, quantile_cont(voice_total_duration_mins, 0.5) AS p50, quantile_cont(voice_total_duration_mins, 0.75) AS p75, max(voice_total_duration_mins) AS max FROM capped
UNION ALL
SELECT 'voice_total_calls' AS feature, count(voice_total_calls) AS count, avg(voice_total_calls) AS mean, stddev_samp(voice_total_calls) AS std, min(voice_total_calls) AS min, quantile_cont(voice_total_calls, 0.25) AS p25, quantile_cont(voice_total_calls, 0.5) AS p50, quantile_cont(voice_total_calls, 0.75) AS p75, max(voice_total_calls) AS max FROM capped
UNION ALL
SELECT 'sms_total_messages' AS feature, count(sms_total_messages) AS count, avg(sms_total_messages) AS mean, stddev_samp(sms_total_messages) AS std, min(sms_total_messages) AS min, quantile_cont(sms_total_messages, 0.25) AS p25, quantile_cont(sms_total_messages, 0.5) AS p50, quantile_cont(sms_total_messages, 0.75) AS p75, max(sms_total_messages) AS max FROM capped
UNION ALL
SELECT 'data_total_mb' AS feature, count(data_total_mb) AS count, avg(data_total_mb) AS mean, stddev_samp(data_total_mb) AS std, min(data_total_mb) AS min, quantile_cont(data_total_mb, 0.25) AS p25, quantile_cont(data_total_mb, 0.5) AS p50, quantile_cont(data_total_mb, 0.75) AS p75, max(data_total_mb) AS max FROM capped
UNION ALL
SELECT 'intl_total_calls' AS feature, count(intl_total_calls) AS count, avg(intl_total_calls) AS mean, stddev_samp(intl_total_calls) AS std, min(intl_total_calls) AS min, quantile_cont(intl_total_calls, 0.25) AS p25, quantile_cont(intl_total_calls, 0.5) AS p50, quantile_cont(intl_total_calls, 0.75) AS p75, max(intl_total_calls) AS max FROM capped
UNION ALL
SELECT 'intl_total_duration_mins' AS feature, count(intl_total_duration_mins) AS count, avg(intl_total_duration_mins) AS mean, stddev_samp(intl_total_duration_mins) AS std, min(intl_total_duration_mins) AS min, quantile_cont(intl_total_duration_mins, 0.25) AS p25, quantile_cont(intl_total_duration_mins, 0.5) AS p50, quantile_cont(intl_total_duration_mins, 0.75) AS p75, max(intl_total_duration_mins) AS max FROM capped
UNION ALL
SELECT 'is_international_user' AS feature, count(is_international_user) AS count, avg(is_international_user) AS mean, stddev_samp(is_international_user) AS std, min(is_international_user) AS min, quantile_cont(is_international_user, 0.25) AS p25, quantile_cont(is_international_user, 0.5) AS p50, quantile_cont(is_international_user, 0.75) AS p75, max(is_international_user) AS max FROM capped
