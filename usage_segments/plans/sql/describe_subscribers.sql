-- Each subscriber row's usage description and its MD5 hash.
WITH described AS (
  SELECT u.subscriberid,
         coalesce(u.voice_total_calls, 0) AS voice_total_calls, coalesce(u.data_total_mb, 0.0) AS data_total_mb,
         coalesce(u.sms_total_messages, 0) AS sms_total_messages, coalesce(i.intl_total_calls, 0) AS intl_total_calls
  FROM usage_clean u LEFT JOIN intl_clean i ON u.subscriberid = i.subscriberid),
descriptions AS (
  SELECT subscriberid, 'Customer ' || CAST(subscriberid AS VARCHAR) || ': ' || CASE WHEN round_even(CAST(voice_total_calls AS DOUBLE), 0) = 0 AND voice_total_calls < 0 THEN '-0' ELSE printf('%.0f', round_even(CAST(voice_total_calls AS DOUBLE), 0)) END || ' voice calls, ' || CASE WHEN round_even(CAST(data_total_mb AS DOUBLE), 0) = 0 AND data_total_mb < 0 THEN '-0' ELSE printf('%.0f', round_even(CAST(data_total_mb AS DOUBLE), 0)) END || ' MB data, ' || CASE WHEN round_even(CAST(sms_total_messages AS DOUBLE), 0) = 0 AND sms_total_messages < 0 THEN '-0' ELSE printf('%.0f', round_even(CAST(sms_total_messages AS DOUBLE), 0)) END || ' SMS, ' || CASE WHEN intl_total_calls > 0 THEN CASE WHEN round_even(CAST(intl_total_calls AS DOUBLE), 0) = 0 AND intl_total_calls < 0 THEN '-0' ELSE printf('%.0f', round_even(CAST(intl_total_calls AS DOUBLE), 0)) END || ' international calls' ELSE '' END AS description FROM described)
SELECT subscriberid, description, md5(description) AS text_hash FROM descriptions
