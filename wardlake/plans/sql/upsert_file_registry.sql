SELECT
    object_path,
    min(seen_at) AS first_seen_at,
    max(seen_at) AS last_seen_at,
    count(DISTINCT seen_at) AS times_seen,
    CASE WHEN bool_and(landed) THEN 'inserted' WHEN bool_or(landed) THEN 'updated' ELSE 'unchanged' END AS change
FROM (
    SELECT object_path, created_at AS seen_at, false AS landed FROM raw_file_registry
    UNION ALL
    SELECT 'bronze/' || file_path, landed_at, true FROM landing_files WHERE NOT contains(file_path, '/')
)
GROUP BY object_path
