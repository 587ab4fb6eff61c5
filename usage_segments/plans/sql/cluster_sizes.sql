-- Rows and share per stored density label; noise apart; number of clusters.
WITH g AS (SELECT label, count(*) AS rows FROM labelled_dbscan GROUP BY label),
t AS (SELECT CAST(sum(rows) AS BIGINT) AS n, count(*) FILTER (WHERE label <> -1) AS nc,
             CAST(coalesce(sum(rows) FILTER (WHERE label = -1), 0) AS BIGINT) AS nr FROM g)
SELECT CAST(label AS INTEGER) AS label,
       CASE WHEN label = -1 THEN 'Noise' ELSE 'Cluster ' || CAST(label AS VARCHAR) END AS label_name,
       rows, CAST(rows AS DOUBLE) / n * 100 AS pct, nc AS n_clusters, nr AS noise_rows, CAST(nr AS DOUBLE) / n * 100 AS noise_pct
FROM g, t
