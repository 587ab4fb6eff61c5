-- Six features clipped at their interpolated 99th percentile.
WITH caps AS (
SELECT
  quantile_cont(voice_total_duration_mins, 0.99) AS cap_voice_total_duration_mins,
  quantile_cont(voice_total_calls, 0.99) AS cap_voice_total_calls,
  quantile_cont(sms_total_messages, 0.99) AS cap_sms_total_messages,
  quantile_cont(data_total_mb, 0.99) AS cap_data_total_mb,
  quantile_cont(intl_total_calls, 0.99) AS cap_intl_total_calls,
  quantile_cont(intl_total_duration_mins, 0.99) AS cap_intl_total_duration_mins
FROM features)
SELECT subscriberid,
  least(CAST(voice_total_duration_mins AS DOUBLE), cap_voice_total_duration_mins) AS voice_total_duration_mins,
  least(CAST(voice_total_calls AS DOUBLE), cap_voice_total_calls) AS voice_total_calls,
  least(CAST(sms_total_messages AS DOUBLE), cap_sms_total_messages) AS sms_total_messages,
  least(CAST(data_total_mb AS DOUBLE), cap_data_total_mb) AS data_total_mb,
  least(CAST(intl_total_calls AS DOUBLE), cap_intl_total_calls) AS intl_total_calls,
  least(CAST(intl_total_duration_mins AS DOUBLE), cap_intl_total_duration_mins) AS intl_total_duration_mins,
  is_international_user
FROM features, caps
