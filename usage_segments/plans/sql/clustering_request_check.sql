-- Validation of each distinct logged clustering request.
WITH req AS (SELECT DISTINCT request_id, algorithm, n_clusters, requested_at FROM clustering_requests),
n AS (SELECT count(*) AS rows FROM serving),
checked AS (
  SELECT request_id, algorithm, n_clusters,
         CASE WHEN algorithm IS NULL THEN 'algorithm is missing'
              WHEN algorithm NOT IN ('kmeans', 'dbscan') THEN 'unknown algorithm ''' || algorithm || ''''
              WHEN algorithm = 'kmeans' AND n_clusters IS NULL THEN 'n_clusters is missing'
              WHEN algorithm = 'kmeans' AND n_clusters < 2 THEN 'n_clusters must be at least 2'
              WHEN algorithm = 'kmeans' AND n_clusters > rows THEN 'n_clusters exceeds the number of rows'
         END AS reason
  FROM req, n)
SELECT request_id, algorithm, n_clusters, reason IS NULL AS valid, reason FROM checked
