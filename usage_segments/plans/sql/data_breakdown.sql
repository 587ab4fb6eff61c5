-- Total download and upload volume in GB.
SELECT 'Download' AS type, coalesce(sum(data_downlink_mb), 0.0) / 1024 AS gb FROM serving
UNION ALL
SELECT 'Upload' AS type, coalesce(sum(data_uplink_mb), 0.0) / 1024 AS gb FROM serving
