-- Cluster summary of k-means clusters 1, 3 and 5; shares stay over all rows.
WITH summary AS (
  SELECT CAST(kmeans_cluster AS INTEGER) AS cluster_id, count(*) AS size,
         CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () * 100 AS percentage,
         avg(voice_total_duration_mins) AS avg_voice_mins, avg(data_total_mb) AS avg_data_mb,
         avg(sms_total_messages) AS avg_sms, avg(intl_total_calls) AS avg_intl_calls
  FROM serving GROUP BY kmeans_cluster)
SELECT * FROM summary WHERE cluster_id IN (1, 3, 5)
