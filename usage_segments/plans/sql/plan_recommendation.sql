-- Plan validity and 120-150% allowance ranges per serving row.
SELECT subscriberid,
       CASE WHEN voice_total_calls < 5 AND data_total_mb < 50 THEN 'Daily' WHEN voice_total_calls < 50 AND data_total_mb < 500 THEN 'Weekly' ELSE 'Monthly' END AS validity,
       CASE WHEN voice_total_duration_mins > 0 THEN CAST(voice_total_duration_mins AS DOUBLE) * 1.2 END AS minutes_low, CASE WHEN voice_total_duration_mins > 0 THEN CAST(voice_total_duration_mins AS DOUBLE) * 1.5 END AS minutes_high,
       CASE WHEN data_total_mb > 0 THEN CAST(data_total_mb AS DOUBLE) * 1.2 END AS data_low_mb, CASE WHEN data_total_mb > 0 THEN CAST(data_total_mb AS DOUBLE) * 1.5 END AS data_high_mb,
       CASE WHEN sms_total_messages > 0 THEN CAST(sms_total_messages AS DOUBLE) * 1.2 END AS sms_low, CASE WHEN sms_total_messages > 0 THEN CAST(sms_total_messages AS DOUBLE) * 1.5 END AS sms_high,
       CASE WHEN intl_total_duration_mins > 0 THEN CAST(intl_total_duration_mins AS DOUBLE) * 1.2 END AS intl_low_mins, CASE WHEN intl_total_duration_mins > 0 THEN CAST(intl_total_duration_mins AS DOUBLE) * 1.5 END AS intl_high_mins
FROM serving
