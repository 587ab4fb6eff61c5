-- Spread of stored k-means cluster sizes and mean usage.
WITH summary AS (
  SELECT CAST(kmeans_cluster AS INTEGER) AS cluster_id, count(*) AS size,
         CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () * 100 AS percentage,
         avg(voice_total_duration_mins) AS avg_voice_mins, avg(data_total_mb) AS avg_data_mb,
         avg(sms_total_messages) AS avg_sms, avg(intl_total_calls) AS avg_intl_calls
  FROM serving GROUP BY kmeans_cluster),
s AS (SELECT CAST(sum(size) AS BIGINT) AS t, count(*) AS nc, max(size) AS lg, min(size) AS sm,
             min(avg_voice_mins) AS v0, max(avg_voice_mins) AS v1, min(avg_data_mb) AS d0, max(avg_data_mb) AS d1
      FROM summary WHERE cluster_id IS NOT NULL)
SELECT t AS total_members, nc AS n_clusters, lg AS largest_size,
       CASE WHEN t > 0 THEN CAST(lg AS DOUBLE) / t * 100 ELSE 0.0 END AS largest_pct,
       sm AS smallest_size, CASE WHEN t > 0 THEN CAST(sm AS DOUBLE) / t * 100 ELSE 0.0 END AS smallest_pct,
       v0 AS min_avg_voice, v1 AS max_avg_voice, d0 AS min_avg_data, d1 AS max_avg_data
FROM s
