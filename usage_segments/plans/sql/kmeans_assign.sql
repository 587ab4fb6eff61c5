-- Every golden row assigned to the nearest centre of the stored k-means
-- clusters (means of the standardized features), smaller label on a tie.
WITH st AS (
  SELECT avg(voice_total_duration_mins) AS m1, stddev_pop(voice_total_duration_mins) AS s1,
         avg(voice_total_calls) AS m2, stddev_pop(voice_total_calls) AS s2,
         avg(sms_total_messages) AS m3, stddev_pop(sms_total_messages) AS s3,
         avg(data_total_mb) AS m4, stddev_pop(data_total_mb) AS s4,
         avg(intl_total_calls) AS m5, stddev_pop(intl_total_calls) AS s5,
         avg(intl_total_duration_mins) AS m6, stddev_pop(intl_total_duration_mins) AS s6,
         avg(is_international_user) AS m7, stddev_pop(is_international_user) AS s7
  FROM features),
z AS (
  SELECT row_number() OVER () AS rid, subscriberid,
         CASE WHEN s1 > 0 THEN (voice_total_duration_mins - m1) / s1 ELSE 0.0 END AS z1,
         CASE WHEN s2 > 0 THEN (voice_total_calls - m2) / s2 ELSE 0.0 END AS z2,
         CASE WHEN s3 > 0 THEN (sms_total_messages - m3) / s3 ELSE 0.0 END AS z3,
         CASE WHEN s4 > 0 THEN (data_total_mb - m4) / s4 ELSE 0.0 END AS z4,
         CASE WHEN s5 > 0 THEN (intl_total_calls - m5) / s5 ELSE 0.0 END AS z5,
         CASE WHEN s6 > 0 THEN (intl_total_duration_mins - m6) / s6 ELSE 0.0 END AS z6,
         CASE WHEN s7 > 0 THEN (is_international_user - m7) / s7 ELSE 0.0 END AS z7
  FROM features, st),
centres AS (
  SELECT l.kmeans_cluster AS label, avg(z1) AS c1, avg(z2) AS c2, avg(z3) AS c3, avg(z4) AS c4,
         avg(z5) AS c5, avg(z6) AS c6, avg(z7) AS c7
  FROM z JOIN segment_labels l ON z.subscriberid = l.subscriberid
  WHERE l.kmeans_cluster IS NOT NULL GROUP BY l.kmeans_cluster),
dist AS (
  SELECT z.rid, z.subscriberid, c.label,
         (z1 - c1) * (z1 - c1) + (z2 - c2) * (z2 - c2) + (z3 - c3) * (z3 - c3) + (z4 - c4) * (z4 - c4)
         + (z5 - c5) * (z5 - c5) + (z6 - c6) * (z6 - c6) + (z7 - c7) * (z7 - c7) AS d
  FROM z, centres c),
best AS (
  SELECT *, row_number() OVER (PARTITION BY rid ORDER BY d, label) AS pos FROM dist)
SELECT subscriberid, CAST(label AS INTEGER) AS cluster, d AS sq_distance, sum(d) OVER () AS inertia
FROM best WHERE pos = 1
