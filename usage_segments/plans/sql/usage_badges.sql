-- Voice, data and SMS badges and the international badge per serving row.
SELECT subscriberid,
       CASE WHEN voice_total_calls > 500 THEN 'High' WHEN voice_total_calls > 200 THEN 'Moderate' ELSE 'Low' END AS voice_level,
       CASE WHEN data_total_mb > 1000 THEN 'High' WHEN data_total_mb > 500 THEN 'Moderate' ELSE 'Low' END AS data_level,
       CASE WHEN sms_total_messages > 200 THEN 'High' WHEN sms_total_messages > 50 THEN 'Moderate' ELSE 'Low' END AS sms_level,
       CASE WHEN intl_total_calls > 0 THEN 'International' ELSE 'Domestic Only' END AS reach
FROM serving
