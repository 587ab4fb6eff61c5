-- Top stored-vector hits per request joined to the subscriber's usage figures.
WITH candidates AS (
  SELECT * FROM stored_vectors WHERE vector IS NOT NULL AND subscriberid IN (SELECT subscriberid FROM subscriber_usage)),
requests AS (
  SELECT DISTINCT query_id, query_vector, coalesce(k, 10) AS k FROM search_requests WHERE query_vector IS NOT NULL),
scored AS (
  SELECT r.query_id, r.k, v.subscriberid, v.embedded_at,
         list_sum(list_transform(range(len(r.query_vector)), lambda i: CAST(r.query_vector[i + 1] AS DOUBLE) * CAST(v.vector[i + 1] AS DOUBLE))) AS score
  FROM requests r JOIN candidates v ON len(v.vector) = len(r.query_vector)
  WHERE r.k > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, subscriberid, embedded_at) AS rank FROM scored),
usage_rows AS (
  SELECT u.subscriberid, coalesce(u.voice_total_calls, 0) AS voice_calls, coalesce(u.data_total_mb, 0.0) AS data_mb,
         coalesce(u.sms_total_messages, 0) AS sms, coalesce(i.intl_total_calls, 0) > 0 AS is_international
  FROM usage_clean u LEFT JOIN intl_clean i ON u.subscriberid = i.subscriberid)
SELECT h.query_id, h.subscriberid AS customer_id, h.score AS similarity_score, u.voice_calls, u.data_mb, u.sms, u.is_international
FROM ranked h JOIN usage_rows u ON h.subscriberid = u.subscriberid
WHERE h.rank <= h.k
