-- Every ordered pair of stored k-means clusters on mean voice, MB and SMS.
WITH summary AS (
  SELECT CAST(kmeans_cluster AS INTEGER) AS cluster_id, count(*) AS size,
         CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () * 100 AS percentage,
         avg(voice_total_duration_mins) AS avg_voice_mins, avg(data_total_mb) AS avg_data_mb,
         avg(sms_total_messages) AS avg_sms, avg(intl_total_calls) AS avg_intl_calls
  FROM serving GROUP BY kmeans_cluster),
long AS (
  SELECT cluster_id, size, 'avg_voice_mins' AS metric, avg_voice_mins AS value FROM summary WHERE cluster_id IS NOT NULL
  UNION ALL SELECT cluster_id, size, 'avg_data_mb', avg_data_mb FROM summary WHERE cluster_id IS NOT NULL
  UNION ALL SELECT cluster_id, size, 'avg_sms', avg_sms FROM summary WHERE cluster_id IS NOT NULL),
pairs AS (
  SELECT a.cluster_id AS cluster_a, b.cluster_id AS cluster_b, a.metric, a.size AS size_a, b.size AS size_b,
         a.value AS value_a, b.value AS value_b,
         CASE WHEN a.value > 0 THEN (b.value - a.value) / a.value * 100 ELSE 0.0 END AS delta_pct
  FROM long a JOIN long b ON a.metric = b.metric AND a.cluster_id <> b.cluster_id)
SELECT *, CASE WHEN abs(delta_pct) > 50 THEN 'major' WHEN abs(delta_pct) > 20 THEN 'significant' ELSE 'similar' END AS band
FROM pairs
