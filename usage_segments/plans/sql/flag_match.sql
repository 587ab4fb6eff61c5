-- Per stored k-means cluster and flag: % of members with the flag; strong above 30.
SELECT CAST(label AS INTEGER) AS label, 'call_lover' AS flag, avg(CAST(call_lover AS DOUBLE)) * 100 AS match_pct, avg(CAST(call_lover AS DOUBLE)) * 100 > 30 AS strong FROM labelled_kmeans GROUP BY label
UNION ALL
SELECT CAST(label AS INTEGER) AS label, 'data_lover' AS flag, avg(CAST(data_lover AS DOUBLE)) * 100 AS match_pct, avg(CAST(data_lover AS DOUBLE)) * 100 > 30 AS strong FROM labelled_kmeans GROUP BY label
UNION ALL
SELECT CAST(label AS INTEGER) AS label, 'upload_lover' AS flag, avg(CAST(upload_lover AS DOUBLE)) * 100 AS match_pct, avg(CAST(upload_lover AS DOUBLE)) * 100 > 30 AS strong FROM labelled_kmeans GROUP BY label
UNION ALL
SELECT CAST(label AS INTEGER) AS label, 'download_lover' AS flag, avg(CAST(download_lover AS DOUBLE)) * 100 AS match_pct, avg(CAST(download_lover AS DOUBLE)) * 100 > 30 AS strong FROM labelled_kmeans GROUP BY label
