-- Download and upload shares of all data and the upload-to-download ratio.
WITH s AS (
  SELECT coalesce(sum(data_total_mb), 0.0) AS t, coalesce(sum(data_downlink_mb), 0.0) AS d, coalesce(sum(data_uplink_mb), 0.0) AS u
  FROM serving)
SELECT t AS total_mb, d AS download_mb, u AS upload_mb,
       CASE WHEN t > 0 THEN d / t * 100 ELSE 0.0 END AS download_pct,
       CASE WHEN t > 0 THEN u / t * 100 ELSE 0.0 END AS upload_pct,
       CASE WHEN d > 0 THEN u / d ELSE 0.0 END AS upload_download_ratio
FROM s
