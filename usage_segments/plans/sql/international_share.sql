-- Count and share of golden rows whose key is in the international export.
SELECT CAST(coalesce(sum(is_international_user), 0) AS BIGINT) AS international_rows,
       count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN CAST(sum(is_international_user) AS DOUBLE) / count(*) * 100 ELSE 0.0 END AS international_pct
FROM golden
