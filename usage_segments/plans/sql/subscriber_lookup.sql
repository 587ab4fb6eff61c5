-- Serving rows of every subscriber that holds a stored embedding.
SELECT * FROM serving WHERE subscriberid IN (SELECT subscriberid FROM stored_vectors)
