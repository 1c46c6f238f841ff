-- uses: landed_records
SELECT
    file_id,
    'synthetic_generator' AS source_name,
    file_path AS file_name,
    'bronze/' || file_path AS object_path,
    CASE WHEN contains(file_path[2:], '.') THEN split_part(file_path, '.', -1) ELSE '' END AS file_format,
    CASE WHEN file_format = 'csv' THEN coalesce(records, 0) ELSE 1 END AS row_count,
    'INGESTED' AS status,
    row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, file_id DESC) = 1 AS in_bronze
FROM landing_files
LEFT JOIN (SELECT file_id, max(record_number) AS records FROM landed_records GROUP BY file_id) USING (file_id)
WHERE NOT contains(file_path, '/')
