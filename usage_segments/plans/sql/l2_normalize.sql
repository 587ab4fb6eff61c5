-- Stored embeddings scaled to unit length; zero vectors stay zero.
WITH n AS (
  SELECT subscriberid, embedded_at, vector,
         sqrt(list_sum(list_transform(vector, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm
  FROM stored_vectors WHERE vector IS NOT NULL)
SELECT subscriberid, embedded_at, norm,
       list_transform(vector, lambda x: CAST(CASE WHEN norm > 0 THEN CAST(x AS DOUBLE) / norm ELSE CAST(x AS DOUBLE) END AS FLOAT)) AS vector
FROM n
