-- Every golden row with its stored k-means cluster's annotation.
WITH persona AS (
  SELECT CAST(label AS INTEGER) AS cluster_id,
         CASE WHEN avg(intl_total_calls) > 0.5 THEN 'International Users'
              WHEN avg(data_total_mb) > 500 THEN 'Heavy Data Users'
              WHEN avg(voice_total_duration_mins) > 20 THEN 'Heavy Voice Users'
              WHEN avg(data_total_mb) > 100 THEN 'Moderate Data Users'
              WHEN avg(voice_total_duration_mins) > 5 THEN 'Moderate Voice Users'
              ELSE 'Light Users' END AS persona,
         count(*) AS size,
         CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () * 100 AS pct,
         avg(voice_total_duration_mins) AS avg_voice,
         avg(data_total_mb) / 1024 AS avg_gb,
         avg(intl_total_calls) AS avg_intl
  FROM labelled_kmeans GROUP BY label),
rows_l AS (SELECT g.subscriberid, l.kmeans_cluster FROM golden g LEFT JOIN segment_labels l ON g.subscriberid = l.subscriberid)
SELECT r.subscriberid, r.kmeans_cluster,
       CASE WHEN r.kmeans_cluster = -1 THEN 'Noise' WHEN r.kmeans_cluster IS NOT NULL THEN 'Cluster ' || CAST(r.kmeans_cluster AS VARCHAR) END AS cluster_name,
       CASE WHEN r.kmeans_cluster = -1 THEN 'Outlier/Noise' ELSE p.persona END AS persona,
       CASE WHEN r.kmeans_cluster = -1 THEN NULL ELSE p.size END AS size,
       p.pct, p.avg_voice, p.avg_gb, p.avg_intl
FROM rows_l r LEFT JOIN persona p ON r.kmeans_cluster = p.cluster_id
