-- Z-scores with population statistics; a constant feature gives 0.
WITH st AS (
SELECT
  avg(voice_total_duration_mins) AS m_voice_total_duration_mins, stddev_pop(voice_total_duration_mins) AS s_voice_total_duration_mins,
  avg(voice_total_calls) AS m_voice_total_calls, stddev_pop(voice_total_calls) AS s_voice_total_calls,
  avg(sms_total_messages) AS m_sms_total_messages, stddev_pop(sms_total_messages) AS s_sms_total_messages,
  avg(data_total_mb) AS m_data_total_mb, stddev_pop(data_total_mb) AS s_data_total_mb,
  avg(intl_total_calls) AS m_intl_total_calls, stddev_pop(intl_total_calls) AS s_intl_total_calls,
  avg(intl_total_duration_mins) AS m_intl_total_duration_mins, stddev_pop(intl_total_duration_mins) AS s_intl_total_duration_mins,
  avg(is_international_user) AS m_is_international_user, stddev_pop(is_international_user) AS s_is_international_user
FROM features)
SELECT subscriberid,
  CASE WHEN s_voice_total_duration_mins > 0 THEN (voice_total_duration_mins - m_voice_total_duration_mins) / s_voice_total_duration_mins ELSE 0.0 END AS z_voice_total_duration_mins,
  CASE WHEN s_voice_total_calls > 0 THEN (voice_total_calls - m_voice_total_calls) / s_voice_total_calls ELSE 0.0 END AS z_voice_total_calls,
  CASE WHEN s_sms_total_messages > 0 THEN (sms_total_messages - m_sms_total_messages) / s_sms_total_messages ELSE 0.0 END AS z_sms_total_messages,
  CASE WHEN s_data_total_mb > 0 THEN (data_total_mb - m_data_total_mb) / s_data_total_mb ELSE 0.0 END AS z_data_total_mb,
  CASE WHEN s_intl_total_calls > 0 THEN (intl_total_calls - m_intl_total_calls) / s_intl_total_calls ELSE 0.0 END AS z_intl_total_calls,
  CASE WHEN s_intl_total_duration_mins > 0 THEN (intl_total_duration_mins - m_intl_total_duration_mins) / s_intl_total_duration_mins ELSE 0.0 END AS z_intl_total_duration_mins,
  CASE WHEN s_is_international_user > 0 THEN (is_international_user - m_is_international_user) / s_is_international_user ELSE 0.0 END AS z_is_international_user
FROM features, st
