-- Active SMS senders by band: fixed estimate and measured counts.
WITH q AS (
  SELECT quantile_cont(sms_total_messages, 0.25) AS p25, quantile_cont(sms_total_messages, 0.75) AS p75 FROM serving),
s AS (
  SELECT count(*) FILTER (WHERE sms_total_messages > 0) AS a,
         count(*) FILTER (WHERE sms_total_messages > 0 AND sms_total_messages > p75) AS high,
         count(*) FILTER (WHERE sms_total_messages > 0 AND sms_total_messages > p25 AND sms_total_messages <= p75) AS medium,
         count(*) FILTER (WHERE sms_total_messages > 0 AND sms_total_messages <= p25) AS low
  FROM serving, q)
SELECT 'High' AS band, CAST(floor(a * 0.25) AS BIGINT) AS estimated_users, high AS measured_users FROM s
UNION ALL
SELECT 'Medium' AS band, CAST(floor(a * 0.35) AS BIGINT) AS estimated_users, medium AS measured_users FROM s
UNION ALL
SELECT 'Low' AS band, CAST(a - floor(a * 0.25) - floor(a * 0.35) AS BIGINT) AS estimated_users, low AS measured_users FROM s
