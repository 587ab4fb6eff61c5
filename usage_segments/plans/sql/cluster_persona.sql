-- Persona, size, share and mean usage per stored k-means cluster.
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
  FROM labelled_kmeans GROUP BY label)
SELECT * FROM persona
