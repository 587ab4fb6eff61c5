-- Nulls per clustering feature before filling, and their total.
WITH c AS (
SELECT
  count(*) FILTER (WHERE voice_total_duration_mins IS NULL) AS n_voice_total_duration_mins,
  count(*) FILTER (WHERE voice_total_calls IS NULL) AS n_voice_total_calls,
  count(*) FILTER (WHERE sms_total_messages IS NULL) AS n_sms_total_messages,
  count(*) FILTER (WHERE data_total_mb IS NULL) AS n_data_total_mb,
  count(*) FILTER (WHERE intl_total_calls IS NULL) AS n_intl_total_calls,
  count(*) FILTER (WHERE intl_total_duration_mins IS NULL) AS n_intl_total_duration_mins,
  count(*) FILTER (WHERE is_international_user IS NULL) AS n_is_international_user
FROM golden)
SELECT 'voice_total_duration_mins' AS feature, CAST(n_voice_total_duration_mins AS BIGINT) AS null_count FROM c
UNION ALL
SELECT 'voice_total_calls' AS feature, CAST(n_voice_total_calls AS BIGINT) AS null_count FROM c
UNION ALL
SELECT 'sms_total_messages' AS feature, CAST(n_sms_total_messages AS BIGINT) AS null_count FROM c
UNION ALL
SELECT 'data_total_mb' AS feature, CAST(n_data_total_mb AS BIGINT) AS null_count FROM c
UNION ALL
SELECT 'intl_total_calls' AS feature, CAST(n_intl_total_calls AS BIGINT) AS null_count FROM c
UNION ALL
SELECT 'intl_total_duration_mins' AS feature, CAST(n_intl_total_duration_mins AS BIGINT) AS null_count FROM c
UNION ALL
SELECT 'is_international_user' AS feature, CAST(n_is_international_user AS BIGINT) AS null_count FROM c
UNION ALL
SELECT 'total' AS feature, CAST(n_voice_total_duration_mins + n_voice_total_calls + n_sms_total_messages + n_data_total_mb + n_intl_total_calls + n_intl_total_duration_mins + n_is_international_user AS BIGINT) AS null_count FROM c
