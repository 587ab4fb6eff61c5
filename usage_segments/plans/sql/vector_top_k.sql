-- Exact top-k stored vectors by inner product per logged search request.
WITH candidates AS (SELECT * FROM stored_vectors WHERE vector IS NOT NULL),
requests AS (
  SELECT DISTINCT query_id, query_vector, coalesce(k, 10) AS k FROM search_requests WHERE query_vector IS NOT NULL),
scored AS (
  SELECT r.query_id, r.k, v.subscriberid, v.embedded_at,
         list_sum(list_transform(range(len(r.query_vector)), lambda i: CAST(r.query_vector[i + 1] AS DOUBLE) * CAST(v.vector[i + 1] AS DOUBLE))) AS score
  FROM requests r JOIN candidates v ON len(v.vector) = len(r.query_vector)
  WHERE r.k > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, subscriberid, embedded_at) AS rank FROM scored)
SELECT query_id, CAST(rank AS INTEGER) AS rank, subscriberid, embedded_at, score FROM ranked WHERE rank <= k
