-- Members and mean calls, MB and SMS per stored k-means cluster.
SELECT kmeans_cluster AS cluster, count(*) AS members, avg(voice_total_calls) AS avg_calls,
       avg(data_total_mb) AS avg_data_mb, avg(sms_total_messages) AS avg_sms
FROM serving WHERE kmeans_cluster IS NOT NULL GROUP BY kmeans_cluster
